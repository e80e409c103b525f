-- Open complaints acknowledged at least once: earliest acknowledgement and who to notify.
WITH a AS (
  SELECT target_id, arg_min_null(actor_id, (ts, seq)) AS by, min(ts) AS at
  FROM (SELECT DISTINCT ON (action_id) * FROM app_actions WHERE kind = 'complaint_ack') GROUP BY target_id
)
SELECT c.id AS complaint_id, a.at AS acknowledged_at, a.by AS acknowledged_by, c.user_id AS notify_user_id
FROM complaints c JOIN a ON a.target_id = c.id WHERE c.status = 'open'

-- Todo statuses after status events; completion time survives reopening.
WITH e AS (
  SELECT DISTINCT ON (action_id) target_id, ts, seq, json_extract_string(payload, '$.status') AS s
  FROM app_actions WHERE kind = 'todo_status'
), v AS (
  SELECT target_id, arg_max_null(s, (ts, seq)) AS s, max(ts) FILTER (WHERE s = 'completed') AS done, count(*) AS n
  FROM e WHERE s IN ('pending', 'in_progress', 'completed') GROUP BY target_id
)
SELECT d.id AS todo_id, coalesce(v.s, d.status) AS status, coalesce(v.done, d.completed_at) AS completed_at,
       coalesce(v.n, 0) AS events
FROM todo_list d LEFT JOIN v ON v.target_id = d.id

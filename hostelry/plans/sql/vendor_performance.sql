-- External providers' completions, quote speed, acceptance and accepted value.
WITH d AS (SELECT provider_id, count(*) FILTER (WHERE status = 'completed') AS completed FROM todo_list GROUP BY 1),
q AS (SELECT provider_id, count(*) AS proposals, count(*) FILTER (WHERE status = 'accepted') AS acc,
             sum(quoted_price) FILTER (WHERE status = 'accepted') AS val FROM task_proposals GROUP BY 1),
f AS (SELECT p.provider_id, avg((epoch_us(p.first) - epoch_us(t.created_at)) / 3600000000.0) AS quote_hours
      FROM (SELECT provider_id, task_id, min(created_at) AS first FROM task_proposals GROUP BY 1, 2) p
      JOIN tasks t ON t.id = p.task_id GROUP BY 1)
SELECT v.id AS profile_id, coalesce(d.completed, 0) AS completed, f.quote_hours, coalesce(q.proposals, 0) AS proposals,
       CASE WHEN q.proposals > 0 THEN q.acc / q.proposals END AS acceptance,
       CAST(coalesce(q.val, 0) AS DECIMAL(18,2)) AS accepted_value
FROM user_profiles v LEFT JOIN d ON d.provider_id = v.id LEFT JOIN q ON q.provider_id = v.id
LEFT JOIN f ON f.provider_id = v.id
WHERE v.service_category = 'external' AND (d.provider_id IS NOT NULL OR q.provider_id IS NOT NULL)

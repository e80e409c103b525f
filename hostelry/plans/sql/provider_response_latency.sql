-- Hours from task creation to each provider's first response.
WITH p AS (
  SELECT r.provider_id, (epoch_us(min(r.created_at)) - epoch_us(any_value(t.created_at))) / 3600000000.0 AS h
  FROM task_responses r JOIN tasks t ON t.id = r.task_id GROUP BY r.task_id, r.provider_id
)
SELECT provider_id, count(*) AS tasks, avg(h) AS mean_hours, max(h) AS max_hours FROM p GROUP BY provider_id

-- Done, total and rounded percentage of todos per provider.
SELECT provider_id, count(*) FILTER (WHERE status = 'completed') AS done, count(*) AS total,
       CAST(floor(100.0 * count(*) FILTER (WHERE status = 'completed') / count(*) + 0.5) AS INTEGER) AS pct
FROM todo_list GROUP BY provider_id

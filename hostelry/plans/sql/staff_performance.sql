-- Internal workers' todo completions, rate, hours and May-vs-April 2026 trend.
WITH a AS (
  SELECT provider_id, count(*) AS total, count(*) FILTER (WHERE status = 'completed') AS completed,
         avg(CASE WHEN status = 'completed' THEN (epoch_us(completed_at) - epoch_us(created_at)) / 3600000000.0 END) AS mean_hours,
         count(*) FILTER (WHERE status = 'completed' AND CAST(completed_at AS DATE) >= DATE '2026-05-01'
                          AND CAST(completed_at AS DATE) < DATE '2026-06-01') AS this_month,
         count(*) FILTER (WHERE status = 'completed' AND CAST(completed_at AS DATE) >= DATE '2026-04-01'
                          AND CAST(completed_at AS DATE) < DATE '2026-05-01') AS last_month
  FROM todo_list GROUP BY provider_id
)
SELECT p.id AS profile_id, a.total, a.completed, a.completed / a.total AS rate, a.mean_hours, a.this_month,
       a.last_month, a.this_month - a.last_month AS trend
FROM user_profiles p JOIN a ON a.provider_id = p.id WHERE p.service_category = 'internal'

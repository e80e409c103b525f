-- Overdue unfinished tasks at 2026-03-01 by category and priority.
WITH l AS (
  SELECT category, priority, (epoch_us(TIMESTAMP '2026-03-01 00:00:00') - epoch_us(CAST(due_date AS TIMESTAMP))) / 86400000000.0 AS days
  FROM tasks WHERE status IS DISTINCT FROM 'completed' AND due_date IS NOT NULL
    AND CAST(due_date AS TIMESTAMP) < TIMESTAMP '2026-03-01 00:00:00'
)
SELECT category, priority, count(*) AS overdue, avg(days) AS mean_days_late, max(days) AS max_days_late
FROM l GROUP BY category, priority

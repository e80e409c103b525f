-- Task completions by creation month and by category.
SELECT 'month' AS grouping, CAST(date_trunc('month', created_at) AS DATE) AS month, NULL AS category,
       count(*) AS tasks, count(*) FILTER (WHERE status = 'completed') AS completed,
       count(*) FILTER (WHERE status = 'completed') / count(*) AS rate, count(*) / (SELECT count(*) FROM tasks) AS share
FROM tasks GROUP BY 2
UNION ALL
SELECT 'category', NULL, category, count(*), count(*) FILTER (WHERE status = 'completed'),
       count(*) FILTER (WHERE status = 'completed') / count(*), count(*) / (SELECT count(*) FROM tasks)
FROM tasks GROUP BY category

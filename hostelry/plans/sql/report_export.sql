-- Notifications per UTC creation date.
SELECT CAST(created_at AS DATE) AS created_date, count(*) AS rows FROM notifications GROUP BY 1

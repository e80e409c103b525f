-- Each creator's five most recent tasks.
SELECT created_by, id AS task_id, row_number() OVER (PARTITION BY created_by ORDER BY created_at DESC, id DESC) AS position
FROM tasks QUALIFY position <= 5

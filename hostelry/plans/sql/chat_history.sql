-- Chat positions per task, oldest first, and sender labels.
SELECT id, task_id, row_number() OVER (PARTITION BY task_id ORDER BY created_at ASC, id ASC) AS position,
       CASE WHEN sender_role = 'manager' THEN 'Manager' ELSE 'Service Provider' END AS sender_label
FROM task_messages

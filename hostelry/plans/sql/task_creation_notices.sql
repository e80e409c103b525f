-- Notifications fired by creating each task.
SELECT t.id AS task_id, p.user_id, 'task_assigned' AS type, 'created' AS rule, 'New task assigned to you: ' || t.title AS message
FROM tasks t JOIN user_profiles p ON p.id = t.assigned_to
UNION ALL
SELECT t.id, p.user_id, 'task_assigned', 'assigned', 'You have been assigned a new task: ' || t.title
FROM tasks t JOIN user_profiles p ON p.id = t.assigned_to
UNION ALL
SELECT t.id, m.user_id, 'task_created', 'created', 'New task created: ' || t.title
FROM tasks t JOIN user_profiles m ON m.role = 'manager' AND m.user_id IS DISTINCT FROM t.created_by

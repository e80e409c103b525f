-- Rows deleted and remaining per table after purging completed tasks created before 2025-04-01.
WITH d AS (SELECT id FROM tasks WHERE status = 'completed' AND created_at < TIMESTAMPTZ '2025-04-01 00:00:00+00')
SELECT 'tasks' AS table_name, count(*) FILTER (WHERE id IN (SELECT id FROM d)) AS deleted,
       count(*) FILTER (WHERE id NOT IN (SELECT id FROM d)) AS remaining FROM tasks
UNION ALL SELECT 'notifications', count(*) FILTER (WHERE task_id IN (SELECT id FROM d)),
       count(*) FILTER (WHERE task_id IS NULL OR task_id NOT IN (SELECT id FROM d)) FROM notifications
UNION ALL SELECT 'task_responses', count(*) FILTER (WHERE task_id IN (SELECT id FROM d)),
       count(*) FILTER (WHERE task_id IS NULL OR task_id NOT IN (SELECT id FROM d)) FROM task_responses
UNION ALL SELECT 'task_proposals', count(*) FILTER (WHERE task_id IN (SELECT id FROM d)),
       count(*) FILTER (WHERE task_id IS NULL OR task_id NOT IN (SELECT id FROM d)) FROM task_proposals
UNION ALL SELECT 'todo_list', count(*) FILTER (WHERE task_id IN (SELECT id FROM d)),
       count(*) FILTER (WHERE task_id IS NULL OR task_id NOT IN (SELECT id FROM d)) FROM todo_list
UNION ALL SELECT 'task_messages', count(*) FILTER (WHERE task_id IN (SELECT id FROM d)),
       count(*) FILTER (WHERE task_id IS NULL OR task_id NOT IN (SELECT id FROM d)) FROM task_messages

-- Notices of inserted tasks to assignee and managers, and of accepts to the provider, each inserted row once.
WITH e AS (
  SELECT row_id, table_name, new_row FROM row_changes WHERE op = 'INSERT' AND table_name IN ('tasks', 'task_responses')
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY seq) = 1
), t AS (
  SELECT row_id, json_extract_string(new_row, '$.title') AS title, json_extract_string(new_row, '$.assigned_to') AS assigned_to,
         json_extract_string(new_row, '$.created_by') AS created_by FROM e WHERE table_name = 'tasks'
), r AS (
  SELECT row_id, json_extract_string(new_row, '$.task_id') AS task_id, json_extract_string(new_row, '$.provider_id') AS provider_id
  FROM e WHERE table_name = 'task_responses' AND json_extract_string(new_row, '$.action') = 'accept'
)
SELECT row_id AS source_id, p.user_id, 'task_assigned' AS type, row_id AS task_id, 'New task assigned to you: ' || title AS message
FROM t JOIN user_profiles p ON p.id = assigned_to
UNION
SELECT row_id, m.user_id, 'task_created', row_id, 'New task created: ' || title
FROM t JOIN (SELECT DISTINCT user_id FROM user_profiles WHERE role = 'manager') m ON m.user_id <> created_by
UNION
SELECT r.row_id, p.user_id, 'todo_created', r.task_id, 'A todo list entry has been created for your accepted task'
FROM r JOIN user_profiles p ON p.id = provider_id WHERE task_id IN (SELECT id FROM tasks)

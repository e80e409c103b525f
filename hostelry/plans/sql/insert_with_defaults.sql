-- Inserts of the write log with the defaults of omitted columns; explicit nulls stay.
WITH w AS (
  SELECT id, table_name AS t, row_id, ts, coalesce(new_row, '{}') AS r, coalesce(json_keys(new_row), []) AS k FROM write_log
  WHERE op = 'INSERT' AND table_name IN ('complaints', 'tasks', 'task_responses', 'task_proposals', 'todo_list', 'task_messages',
                                         'notifications', 'user_profiles')
)
SELECT id AS write_id, t AS table_name, row_id,
  CASE WHEN t NOT IN ('complaints', 'tasks', 'task_proposals', 'todo_list') THEN NULL WHEN 'status' IN k THEN r ->> '$.status'
       ELSE CASE t WHEN 'complaints' THEN 'open' WHEN 'tasks' THEN 'todo' ELSE 'pending' END END AS status,
  CASE WHEN t NOT IN ('complaints', 'tasks', 'todo_list') THEN NULL WHEN 'priority' IN k THEN r ->> '$.priority' ELSE 'medium' END AS priority,
  CASE WHEN t <> 'user_profiles' THEN NULL WHEN 'role' IN k THEN r ->> '$.role' ELSE 'guest' END AS role,
  CASE WHEN t NOT IN ('task_messages', 'notifications') THEN NULL WHEN 'is_read' IN k THEN CAST(r ->> '$.is_read' AS BOOLEAN) ELSE false END AS is_read,
  CASE WHEN 'created_at' IN k THEN CAST(CAST(r ->> '$.created_at' AS TIMESTAMPTZ) AS TIMESTAMP) ELSE CAST(ts AS TIMESTAMP) END AS created_at,
  CASE WHEN t = 'notifications' THEN NULL WHEN 'updated_at' IN k THEN CAST(CAST(r ->> '$.updated_at' AS TIMESTAMPTZ) AS TIMESTAMP)
       ELSE CAST(ts AS TIMESTAMP) END AS updated_at
FROM w

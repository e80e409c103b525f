-- Key values on two or more rows per table, and whether those rows are identical.
WITH k AS (
  SELECT 'catalog' AS t, id AS k, count(*) AS n, count(DISTINCT c) AS d FROM (SELECT id, catalog AS c FROM catalog) GROUP BY 2
  UNION ALL SELECT 'user_profiles', id, count(*), count(DISTINCT c) FROM (SELECT id, user_profiles AS c FROM user_profiles) GROUP BY 2
  UNION ALL SELECT 'complaints', id, count(*), count(DISTINCT c) FROM (SELECT id, complaints AS c FROM complaints) GROUP BY 2
  UNION ALL SELECT 'tasks', id, count(*), count(DISTINCT c) FROM (SELECT id, tasks AS c FROM tasks) GROUP BY 2
  UNION ALL SELECT 'task_responses', id, count(*), count(DISTINCT c) FROM (SELECT id, task_responses AS c FROM task_responses) GROUP BY 2
  UNION ALL SELECT 'task_proposals', id, count(*), count(DISTINCT c) FROM (SELECT id, task_proposals AS c FROM task_proposals) GROUP BY 2
  UNION ALL SELECT 'todo_list', id, count(*), count(DISTINCT c) FROM (SELECT id, todo_list AS c FROM todo_list) GROUP BY 2
  UNION ALL SELECT 'task_messages', id, count(*), count(DISTINCT c) FROM (SELECT id, task_messages AS c FROM task_messages) GROUP BY 2
  UNION ALL SELECT 'notifications', id, count(*), count(DISTINCT c) FROM (SELECT id, notifications AS c FROM notifications) GROUP BY 2
  UNION ALL SELECT 'row_changes', CAST(seq AS VARCHAR), count(*), count(DISTINCT c) FROM (SELECT seq, row_changes AS c FROM row_changes) GROUP BY 2
  UNION ALL SELECT 'app_actions', action_id, count(*), count(DISTINCT c) FROM (SELECT action_id, app_actions AS c FROM app_actions) GROUP BY 2
  UNION ALL SELECT 'guest_orders', id, count(*), count(DISTINCT c) FROM (SELECT id, guest_orders AS c FROM guest_orders) GROUP BY 2
)
SELECT t AS table_name, k AS key_value, n AS rows, d = 1 AS identical FROM k WHERE k IS NOT NULL AND n >= 2

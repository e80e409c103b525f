-- References with no parent key, with the wrong-id-space flag.
WITH r AS (
  SELECT 'complaints' AS t, 'user_id' AS c, id, user_id AS v, 'auth' AS space FROM complaints
  UNION ALL SELECT 'tasks', 'created_by', id, created_by, 'auth' FROM tasks
  UNION ALL SELECT 'task_proposals', 'manager_id', id, manager_id, 'auth' FROM task_proposals
  UNION ALL SELECT 'task_messages', 'sender_id', id, sender_id, 'auth' FROM task_messages
  UNION ALL SELECT 'notifications', 'user_id', id, user_id, 'auth' FROM notifications
  UNION ALL SELECT 'tasks', 'assigned_to', id, assigned_to, 'profile' FROM tasks
  UNION ALL SELECT 'task_responses', 'provider_id', id, provider_id, 'profile' FROM task_responses
  UNION ALL SELECT 'task_proposals', 'provider_id', id, provider_id, 'profile' FROM task_proposals
  UNION ALL SELECT 'todo_list', 'provider_id', id, provider_id, 'profile' FROM todo_list
  UNION ALL SELECT 'tasks', 'complaint_id', id, complaint_id, 'complaint' FROM tasks
  UNION ALL SELECT 'notifications', 'complaint_id', id, complaint_id, 'complaint' FROM notifications
  UNION ALL SELECT 'task_responses', 'task_id', id, task_id, 'task' FROM task_responses
  UNION ALL SELECT 'task_proposals', 'task_id', id, task_id, 'task' FROM task_proposals
  UNION ALL SELECT 'todo_list', 'task_id', id, task_id, 'task' FROM todo_list
  UNION ALL SELECT 'task_messages', 'task_id', id, task_id, 'task' FROM task_messages
  UNION ALL SELECT 'notifications', 'task_id', id, task_id, 'task' FROM notifications
)
SELECT t AS table_name, c AS "column", id AS row_id, v AS value,
       CASE space WHEN 'auth' THEN v IN (SELECT id FROM user_profiles) WHEN 'profile' THEN v IN (SELECT user_id FROM user_profiles)
            ELSE false END AS wrong_space
FROM r
WHERE v IS NOT NULL AND NOT (
  (space = 'auth' AND v IN (SELECT user_id FROM user_profiles)) OR
  (space = 'profile' AND v IN (SELECT id FROM user_profiles)) OR
  (space = 'complaint' AND v IN (SELECT id FROM complaints)) OR
  (space = 'task' AND v IN (SELECT id FROM tasks)))

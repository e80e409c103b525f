-- (account, table, row) for responses, quotes, todos and chat.
WITH c AS (
  SELECT 'task_responses' AS table_name, r.id AS row_id, unnest([t.created_by, p.user_id]) AS viewer_id
  FROM task_responses r LEFT JOIN tasks t ON t.id = r.task_id LEFT JOIN user_profiles p ON p.id = r.provider_id
  UNION ALL
  SELECT 'todo_list', d.id, unnest([t.created_by, p.user_id])
  FROM todo_list d LEFT JOIN tasks t ON t.id = d.task_id LEFT JOIN user_profiles p ON p.id = d.provider_id
  UNION ALL
  SELECT 'task_proposals', q.id, unnest([t.created_by, p.user_id, q.manager_id])
  FROM task_proposals q LEFT JOIN tasks t ON t.id = q.task_id LEFT JOIN user_profiles p ON p.id = q.provider_id
  UNION ALL
  SELECT 'task_messages', m.id, unnest([t.created_by, a.user_id])
  FROM task_messages m LEFT JOIN tasks t ON t.id = m.task_id LEFT JOIN user_profiles a ON a.id = t.assigned_to
)
SELECT DISTINCT viewer_id, table_name, row_id FROM c
WHERE viewer_id IN (SELECT user_id FROM user_profiles)

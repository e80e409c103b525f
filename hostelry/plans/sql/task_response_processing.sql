-- Manager notices per valid response and todo notices per accept.
WITH v AS (
  SELECT r.id, r.task_id, r.action, t.created_by, t.title, p.user_id AS provider_user, p.first_name, p.last_name
  FROM task_responses r JOIN tasks t ON t.id = r.task_id JOIN user_profiles p ON p.id = r.provider_id
  WHERE r.action IN ('accept', 'decline', 'propose')
)
SELECT id AS response_id, created_by AS user_id, task_id,
       CASE action WHEN 'accept' THEN 'task_accepted' WHEN 'decline' THEN 'task_declined' ELSE 'task_proposed' END AS type,
       coalesce(first_name, '') || ' ' || coalesce(last_name, '') || ' has ' || action || 'ed your task: ' || coalesce(title, '') AS message
FROM v
UNION ALL
SELECT id, provider_user, task_id, 'todo_created', 'A todo list entry has been created for your accepted task' FROM v WHERE action = 'accept'

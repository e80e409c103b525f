-- Assigned tasks without a response from their current assignee.
SELECT t.id AS task_id, t.assigned_to FROM tasks t
WHERE t.assigned_to IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM task_responses r WHERE r.task_id = t.id AND r.provider_id = t.assigned_to)

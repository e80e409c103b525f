-- (account, task) pairs: managers all, others their assigned tasks.
SELECT DISTINCT v.user_id AS viewer_id, t.id AS task_id
FROM tasks t JOIN user_profiles v
  ON v.id = t.assigned_to OR v.user_id IN (SELECT user_id FROM user_profiles WHERE role = 'manager')
WHERE v.user_id IS NOT NULL

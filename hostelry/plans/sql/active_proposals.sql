-- Pending or countered quotes with the task title.
SELECT p.id AS proposal_id, p.provider_id, p.status, coalesce(nullif(t.title, ''), 'Unknown Task') AS task_title
FROM task_proposals p LEFT JOIN tasks t ON t.id = p.task_id
WHERE p.status IN ('pending', 'counter_proposed')

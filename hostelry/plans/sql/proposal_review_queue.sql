-- Pending quotes with queue size, task title and the task's assignee name.
SELECT p.id AS proposal_id, count(*) OVER () AS queue_size,
       coalesce(nullif(t.title, ''), 'Unknown Task') AS task_title,
       coalesce(nullif(t.assignee_name, ''), 'Unknown Provider') AS provider_name
FROM task_proposals p LEFT JOIN tasks t ON t.id = p.task_id
WHERE p.status = 'pending'

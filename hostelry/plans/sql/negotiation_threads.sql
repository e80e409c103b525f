-- One thread per quote with its task's unread count and last message time.
SELECT p.id AS proposal_id, p.task_id, p.status, p.quoted_price,
       coalesce((SELECT count(*) FROM task_messages m WHERE m.task_id = p.task_id AND m.is_read = false), 0) AS unread,
       (SELECT max(created_at) FROM task_messages m WHERE m.task_id = p.task_id) AS last_message_at
FROM task_proposals p

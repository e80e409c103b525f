-- Files of task chats that an account may open: it can read the message, and sent it or takes part in a quote.
SELECT DISTINCT v.user_id AS viewer_id, m.id AS message_id, m.a.id AS attachment_id
FROM (SELECT id, task_id, sender_id, unnest(attachments) AS a FROM task_messages) m
JOIN user_profiles v ON v.user_id IS NOT NULL
WHERE m.a.id IS NOT NULL
  AND EXISTS (SELECT 1 FROM tasks t WHERE t.id = m.task_id AND (t.created_by = v.user_id
              OR t.assigned_to IN (SELECT id FROM user_profiles p WHERE p.user_id = v.user_id AND p.id IS NOT NULL)))
  AND (m.sender_id = v.user_id OR EXISTS (SELECT 1 FROM task_proposals q WHERE q.task_id = m.task_id AND (q.manager_id = v.user_id
              OR q.provider_id IN (SELECT id FROM user_profiles p WHERE p.user_id = v.user_id AND p.id IS NOT NULL))))

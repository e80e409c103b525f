-- Bridge rows from attachments to carrying and inheriting rows.
WITH own AS (
  SELECT 'complaint' AS owner_type, id AS owner_id, unnest(attachments).id AS attachment_id FROM complaints
  UNION ALL SELECT 'proposal', id, unnest(attachments).id FROM task_proposals
  UNION ALL SELECT 'message', id, unnest(attachments).id FROM task_messages
  UNION ALL SELECT 'todo', id, unnest(attachments).id FROM todo_list
  UNION ALL SELECT 'task', t.id, unnest(c.attachments).id FROM tasks t JOIN complaints c ON c.id = t.complaint_id
)
SELECT DISTINCT owner_type, owner_id, attachment_id FROM own WHERE attachment_id IS NOT NULL

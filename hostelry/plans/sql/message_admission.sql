-- Task-chat admission of every message.
WITH r AS (
  SELECT m.id, CASE WHEN NOT coalesce(regexp_matches(m.message_text, '\S'), false) THEN 'blank'
                    WHEN t.id IS NULL OR t.status IS DISTINCT FROM 'todo' THEN 'task_status' END AS reason
  FROM task_messages m LEFT JOIN tasks t ON t.id = m.task_id
)
SELECT id, reason IS NULL AS admitted, reason FROM r

-- Complaint funnel per type.
WITH t AS (
  SELECT t.complaint_id, min(t.created_at) AS first_task,
         bool_or(EXISTS (SELECT 1 FROM task_responses r WHERE r.task_id = t.id)) AS resp,
         bool_or(EXISTS (SELECT 1 FROM todo_list d WHERE d.task_id = t.id AND d.status = 'completed')) AS done
  FROM tasks t WHERE t.complaint_id IS NOT NULL GROUP BY t.complaint_id
)
SELECT c.complaint_type, count(*) AS complaints, count(t.complaint_id) AS with_task,
       count(*) FILTER (WHERE t.resp) AS with_response, count(*) FILTER (WHERE t.done) AS with_done,
       avg((epoch_us(t.first_task) - epoch_us(c.created_at)) / 3600000000.0) AS hours_to_task
FROM complaints c LEFT JOIN t ON t.complaint_id = c.id GROUP BY c.complaint_type

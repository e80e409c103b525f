-- task_assigned notices from task inserts and updates that set a new assignee.
WITH e AS (
  SELECT DISTINCT ON (seq) seq, op, row_id, json_extract_string(new_row, '$.assigned_to') AS na,
         json_extract_string(old_row, '$.assigned_to') AS oa, json_extract_string(new_row, '$.title') AS title
  FROM row_changes WHERE table_name = 'tasks' AND op IN ('INSERT', 'UPDATE')
)
SELECT e.seq, e.row_id AS task_id, p.user_id, 'task_assigned' AS type, 'You have been assigned a new task: ' || e.title AS message
FROM e JOIN user_profiles p ON p.id = e.na
WHERE e.na IS NOT NULL AND (e.op = 'INSERT' OR e.na IS DISTINCT FROM e.oa)

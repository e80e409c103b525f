-- Typed task rows decoded from the change feed (redeliveries kept).
SELECT seq, op, json_extract_string(new_row, '$.id') AS id, json_extract_string(new_row, '$.title') AS title,
       json_extract_string(new_row, '$.status') AS status, json_extract_string(new_row, '$.priority') AS priority,
       json_extract_string(new_row, '$.assigned_to') AS assigned_to, json_extract_string(new_row, '$.created_by') AS created_by,
       TRY_CAST(json_extract_string(new_row, '$.updated_at') AS TIMESTAMPTZ) AS updated_at
FROM row_changes WHERE table_name = 'tasks' AND new_row IS NOT NULL

-- Chat histories from message inserts: each id once (lowest seq), positioned within its task.
WITH m AS (
  SELECT row_id AS message_id, json_extract_string(new_row, '$.task_id') AS task_id,
         json_extract_string(new_row, '$.sender_id') AS sender_id, json_extract_string(new_row, '$.sender_role') AS sender_role,
         json_extract_string(new_row, '$.message_text') AS message_text,
         TRY_CAST(json_extract_string(new_row, '$.created_at') AS TIMESTAMPTZ) AS created_at
  FROM row_changes WHERE table_name = 'task_messages' AND op = 'INSERT'
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY seq) = 1
)
SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY created_at ASC NULLS LAST, message_id) AS position FROM m

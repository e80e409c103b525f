-- Notification inserts from the feed whose id is not yet in the table (lowest seq per id).
WITH b AS (
  SELECT row_id, seq, new_row FROM row_changes WHERE table_name = 'notifications' AND op = 'INSERT'
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY seq) = 1
)
SELECT row_id AS id, seq, json_extract_string(new_row, '$.user_id') AS user_id, json_extract_string(new_row, '$.type') AS type,
       TRY_CAST(json_extract_string(new_row, '$.is_read') AS BOOLEAN) AS is_read,
       TRY_CAST(json_extract_string(new_row, '$.created_at') AS TIMESTAMPTZ) AS created_at
FROM b WHERE row_id NOT IN (SELECT id FROM notifications WHERE id IS NOT NULL)

-- Finalized negotiations per task from accepting proposal updates.
WITH u AS (
  SELECT DISTINCT ON (seq) seq, ts, row_id, json_extract_string(new_row, '$.task_id') AS task_id, new_row
  FROM row_changes WHERE table_name = 'task_proposals' AND op = 'UPDATE'
    AND json_extract_string(new_row, '$.status') = 'accepted'
), w AS (
  SELECT * FROM u WHERE task_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY ts DESC, seq DESC) = 1
)
SELECT w.task_id, w.row_id AS proposal_id, 'finalized' AS status,
       TRY_CAST(json_extract_string(new_row, '$.quoted_price') AS DECIMAL(12,2)) AS final_price,
       json_extract_string(new_row, '$.proposed_timeline') AS final_timeline,
       json_extract_string(new_row, '$.proposal_notes') AS final_notes, w.ts AS finalized_at,
       json_extract_string(new_row, '$.provider_id') AS provider_id,
       TRY_CAST(nullif(regexp_extract(t.estimated_time, '^\s*(\d+)', 1), '') AS DECIMAL(5,2)) AS estimated_hours
FROM w LEFT JOIN tasks t ON t.id = w.task_id

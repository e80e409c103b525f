-- First-to-last quoted price per proposal over inserts and updates.
WITH e AS (
  SELECT DISTINCT ON (seq) seq, ts, op, row_id,
         TRY_CAST(json_extract_string(new_row, '$.quoted_price') AS DECIMAL(12,2)) AS price,
         json_extract_string(old_row, '$.status') AS os, json_extract_string(new_row, '$.status') AS ns
  FROM row_changes WHERE table_name = 'task_proposals' AND op IN ('INSERT', 'UPDATE')
)
SELECT row_id AS proposal_id, arg_min_null(price, (ts, seq)) AS first_price, arg_max_null(price, (ts, seq)) AS last_price,
       CAST(arg_max_null(price, (ts, seq)) - arg_min_null(price, (ts, seq)) AS DECIMAL(12,2)) AS change,
       count(*) FILTER (WHERE op = 'UPDATE') AS updates,
       count(*) FILTER (WHERE op = 'UPDATE' AND os IS DISTINCT FROM ns) AS status_changes
FROM e GROUP BY row_id

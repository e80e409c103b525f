-- Current live rows of every table from the change feed.
WITH w AS (
  SELECT table_name, row_id, arg_max_null(op, (ts, seq)) AS op, arg_max_null(new_row, (ts, seq)) AS row_json,
         max((ts, seq)) AS k
  FROM (SELECT DISTINCT ON (seq) * FROM row_changes) GROUP BY table_name, row_id
)
SELECT table_name, row_id, row_json, k[1] AS last_ts, k[2] AS last_seq FROM w WHERE op IN ('INSERT', 'UPDATE')

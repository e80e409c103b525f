-- Live tasks by status from the change feed.
WITH w AS (
  SELECT row_id, arg_max_null(op, (ts, seq)) AS op, arg_max_null(new_row, (ts, seq)) AS new_row
  FROM (SELECT DISTINCT ON (seq) * FROM row_changes WHERE table_name = 'tasks') GROUP BY row_id
)
SELECT json_extract_string(new_row, '$.status') AS status, count(*) AS tasks,
       count(json_extract_string(new_row, '$.assigned_to')) AS assigned
FROM w WHERE op IN ('INSERT', 'UPDATE') GROUP BY 1

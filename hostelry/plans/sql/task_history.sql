-- Task versions: runs of events with one status and assignee, ended by the next change or removal.
WITH e AS (
  SELECT DISTINCT ON (seq) row_id, ts, seq, op <> 'DELETE' AND new_row IS NOT NULL AS live,
         json_extract_string(new_row, '$.status') AS status, json_extract_string(new_row, '$.assigned_to') AS assigned_to
  FROM row_changes WHERE table_name = 'tasks'
), c AS (
  SELECT * FROM e
  WINDOW w AS (PARTITION BY row_id ORDER BY ts, seq)
  QUALIFY CASE WHEN live THEN lag(live) OVER w IS NOT TRUE OR lag(status) OVER w IS DISTINCT FROM status
                                OR lag(assigned_to) OVER w IS DISTINCT FROM assigned_to
               ELSE coalesce(lag(live) OVER w, FALSE) END
), v AS (
  SELECT *, lead(ts) OVER (PARTITION BY row_id ORDER BY ts, seq) AS valid_to FROM c
)
SELECT row_id AS task_id, seq AS from_seq, ts AS valid_from, valid_to, status, assigned_to FROM v WHERE live

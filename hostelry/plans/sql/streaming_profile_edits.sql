-- Keystroke bursts (edits at most 500 ms apart) with their last value.
WITH e AS (
  SELECT DISTINCT ON (action_id) target_id, ts, seq, json_extract_string(payload, '$.field') AS field,
         json_extract_string(payload, '$.value') AS value
  FROM app_actions WHERE kind = 'profile_edit'
), g AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 500000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY target_id, field ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM (SELECT *, lag(ts) OVER (PARTITION BY target_id, field ORDER BY ts, seq) AS prev FROM e)
)
SELECT target_id AS profile_id,
       CASE field WHEN 'firstName' THEN 'first_name' WHEN 'lastName' THEN 'last_name' ELSE field END AS "column",
       min(ts) AS burst_start, max(ts) AS ts, arg_max_null(value, (ts, seq)) AS value, count(*) AS edits
FROM g GROUP BY target_id, field, b

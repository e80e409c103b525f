-- Profile edits kept after the 500 ms debounce.
WITH e AS (
  SELECT DISTINCT ON (action_id) action_id, target_id, ts, seq, json_extract_string(payload, '$.field') AS field,
         json_extract_string(payload, '$.value') AS value
  FROM app_actions WHERE kind = 'profile_edit'
), n AS (
  SELECT *, lead(ts) OVER (PARTITION BY target_id, field ORDER BY ts, seq) AS nxt FROM e
)
SELECT action_id, target_id AS profile_id,
       CASE field WHEN 'firstName' THEN 'first_name' WHEN 'lastName' THEN 'last_name' ELSE field END AS "column", value, ts
FROM n WHERE nxt IS NULL OR epoch_us(nxt) - epoch_us(ts) > 500000

-- Profiles patched by their latest edit per column.
WITH e AS (
  SELECT DISTINCT ON (action_id) target_id, ts, seq,
         CASE json_extract_string(payload, '$.field') WHEN 'firstName' THEN 'first_name' WHEN 'lastName' THEN 'last_name'
              ELSE json_extract_string(payload, '$.field') END AS col, json_extract_string(payload, '$.value') AS value
  FROM app_actions WHERE kind = 'profile_edit'
), l AS (
  SELECT target_id, col, arg_max_null(value, (ts, seq)) AS value FROM e
  WHERE col IN ('first_name', 'last_name', 'phone', 'location', 'room_number') GROUP BY 1, 2
), t AS (
  SELECT target_id, max(ts) AS ts FROM e WHERE col IN ('first_name', 'last_name', 'phone', 'location', 'room_number') GROUP BY 1
)
SELECT p.id,
  CASE WHEN EXISTS (SELECT 1 FROM l WHERE l.target_id = p.id AND col = 'first_name') THEN (SELECT value FROM l WHERE l.target_id = p.id AND col = 'first_name') ELSE p.first_name END AS first_name,
  CASE WHEN EXISTS (SELECT 1 FROM l WHERE l.target_id = p.id AND col = 'last_name') THEN (SELECT value FROM l WHERE l.target_id = p.id AND col = 'last_name') ELSE p.last_name END AS last_name,
  CASE WHEN EXISTS (SELECT 1 FROM l WHERE l.target_id = p.id AND col = 'phone') THEN (SELECT value FROM l WHERE l.target_id = p.id AND col = 'phone') ELSE p.phone END AS phone,
  CASE WHEN EXISTS (SELECT 1 FROM l WHERE l.target_id = p.id AND col = 'location') THEN (SELECT value FROM l WHERE l.target_id = p.id AND col = 'location') ELSE p.location END AS location,
  CASE WHEN EXISTS (SELECT 1 FROM l WHERE l.target_id = p.id AND col = 'room_number') THEN (SELECT value FROM l WHERE l.target_id = p.id AND col = 'room_number') ELSE p.room_number END AS room_number,
  t.ts AS updated_at
FROM user_profiles p JOIN t ON t.target_id = p.id

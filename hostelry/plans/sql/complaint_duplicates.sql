-- Double submissions within 60 seconds, chained, pointing at the earliest.
WITH c AS (
  SELECT id, created_at, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e, room_number, complaint_type, description
  FROM complaints
  WHERE email IS NOT NULL AND room_number IS NOT NULL AND complaint_type IS NOT NULL AND description IS NOT NULL
), g AS (
  SELECT *, CASE WHEN lag(created_at) OVER w IS NULL
                   OR epoch_us(created_at) - epoch_us(lag(created_at) OVER w) > 60000000 THEN 1 ELSE 0 END AS new
  FROM c WINDOW w AS (PARTITION BY e, room_number, complaint_type, description ORDER BY created_at, id)
), h AS (
  SELECT *, sum(new) OVER (PARTITION BY e, room_number, complaint_type, description ORDER BY created_at, id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain FROM g
), o AS (
  SELECT id, first_value(id) OVER p AS original_id, count(*) OVER (PARTITION BY e, room_number, complaint_type, description, chain) AS n
  FROM h WINDOW p AS (PARTITION BY e, room_number, complaint_type, description, chain ORDER BY created_at, id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT id, original_id FROM o WHERE n >= 2 AND id <> original_id

-- Nights occupied per room type over the whole booking calendar.
WITH s AS (
  SELECT o.room_id, CAST(o.check_in AS DATE) AS a, CAST(o.check_out AS DATE) AS b FROM guest_orders o
  JOIN catalog c ON c.id = o.room_id AND c.channel = 'rooms'
  WHERE o.channel = 'rooms' AND o.status NOT IN ('cancelled', 'no_show') AND CAST(o.check_in AS DATE) < CAST(o.check_out AS DATE)
), nights AS (
  SELECT CAST(unnest(generate_series(min(a), max(b) - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS night FROM s
)
SELECT c.id AS room_id, n.night, count(s.room_id) AS booked, c.max_availability - count(s.room_id) AS free
FROM catalog c CROSS JOIN nights n LEFT JOIN s ON s.room_id = c.id AND s.a <= n.night AND n.night < s.b
WHERE c.channel = 'rooms' GROUP BY c.id, n.night, c.max_availability

-- Nightly occupancy, ADR and RevPAR for 250 rooms.
WITH s AS (
  SELECT CAST(o.check_in AS DATE) AS d0, CAST(o.check_out AS DATE) AS d1,
         CASE WHEN c.id IS NULL THEN 0 ELSE coalesce(c.price, 0) END AS rate
  FROM guest_orders o LEFT JOIN catalog c ON c.id = o.room_id
  WHERE o.channel = 'rooms' AND o.status NOT IN ('cancelled', 'no_show') AND o.check_in IS NOT NULL
    AND o.check_out IS NOT NULL
), n AS (
  SELECT CAST(unnest(generate_series(d0, d1 - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS night, rate
  FROM s WHERE d1 > d0
)
SELECT night, count(*) AS sold, CAST(sum(rate) AS DECIMAL(18,2)) AS room_revenue, count(*) / 250.0 AS occupancy,
       CAST(sum(rate) AS DOUBLE) / count(*) AS adr, count(*) / 250.0 * (CAST(sum(rate) AS DOUBLE) / count(*)) AS revpar
FROM n GROUP BY night

-- Occupancy, ADR and RevPAR for 250 rooms by night and by month, nights without guests included.
WITH s AS (
  SELECT CAST(o.check_in AS DATE) AS d0, CAST(o.check_out AS DATE) AS d1, coalesce(c.price, 0) AS rate
  FROM guest_orders o LEFT JOIN catalog c ON c.id = o.room_id
  WHERE o.channel = 'rooms' AND o.status NOT IN ('cancelled', 'no_show') AND CAST(o.check_in AS DATE) < CAST(o.check_out AS DATE)
), d AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(d0)), CAST(last_day(max(d1) - 1) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM s
), n AS (
  SELECT day, count(s.d0) AS sold, coalesce(sum(rate), 0) AS revenue FROM d LEFT JOIN s ON day >= d0 AND day < d1 GROUP BY day
), g AS (
  SELECT 'day' AS grain, day AS period, sold, revenue FROM n
  UNION ALL SELECT 'month', CAST(date_trunc('month', day) AS DATE), sold, revenue FROM n
)
SELECT grain, period, CAST(sum(sold) AS BIGINT) AS sold, 250 * count(*) AS available, CAST(sum(revenue) AS DECIMAL(18,2)) AS room_revenue,
       sum(sold) / (250 * count(*)) AS occupancy, CASE WHEN sum(sold) > 0 THEN CAST(sum(revenue) AS DOUBLE) / sum(sold) END AS adr,
       CAST(sum(revenue) AS DOUBLE) / (250 * count(*)) AS revpar
FROM g GROUP BY grain, period

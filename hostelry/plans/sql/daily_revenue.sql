-- Room revenue, bookings and average rate per booking day (cancelled excluded).
WITH s AS (
  SELECT CAST(o.placed_at AS DATE) AS day,
         (CASE WHEN c.id IS NULL THEN 0 ELSE coalesce(c.price, 0) END)
         * coalesce(CAST(ceil((epoch_us(o.check_out) - epoch_us(o.check_in)) / 86400000000.0) AS BIGINT), 0) AS rev
  FROM guest_orders o LEFT JOIN catalog c ON c.id = o.room_id
  WHERE o.channel = 'rooms' AND o.status IS DISTINCT FROM 'cancelled'
)
SELECT day, count(*) AS bookings, CAST(sum(rev) AS DECIMAL(18,2)) AS revenue, CAST(sum(rev) AS DOUBLE) / count(*) AS avg_rate
FROM s GROUP BY day

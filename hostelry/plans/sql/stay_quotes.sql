-- Nights, subtotal, savings, 15% tax and preview points of every room booking.
WITH s AS (
  SELECT o.id,
         COALESCE(CAST(ceil((epoch_us(o.check_out) - epoch_us(o.check_in)) / 86400000000.0) AS BIGINT), 0) AS nights,
         CASE WHEN c.id IS NULL THEN 0 ELSE COALESCE(c.price, 0) END AS rate,
         CASE WHEN c.id IS NULL THEN 0 ELSE c.original_price END AS list
  FROM guest_orders o LEFT JOIN catalog c ON c.id = o.room_id
  WHERE o.channel = 'rooms'
)
SELECT id AS order_id, nights,
       CAST(rate * nights AS DECIMAL(18,2)) AS subtotal,
       CAST((list - rate) * nights AS DECIMAL(18,2)) AS savings,
       CAST(floor(rate * nights * 0.15 + 0.5) AS DECIMAL(18,2)) AS tax,
       CAST(floor(rate * nights / 10 + 0.5) AS BIGINT) AS points_preview
FROM s

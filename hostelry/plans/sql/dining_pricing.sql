-- Dining totals: subtotal, 8% tax, room-service fee, tip, points capped at 20%.
WITH li AS (
  SELECT o.id, x.l.item_id AS item_id, x.l.quantity AS quantity
  FROM guest_orders o, unnest(o.lines) AS x(l)
), s AS (
  SELECT o.id, o.order_type, o.tip_amount, o.tip_percent, o.points, o.use_points,
         CAST(COALESCE(SUM(c.price * li.quantity), 0) AS DECIMAL(18,2)) AS sub
  FROM guest_orders o LEFT JOIN li ON li.id = o.id LEFT JOIN catalog c ON c.id = li.item_id
  WHERE o.channel = 'dining'
  GROUP BY ALL
), t AS (
  SELECT *, sub * 0.08 AS tax, CASE WHEN order_type = 'room_service' THEN 5 ELSE 0 END AS fee,
         CASE WHEN use_points THEN least(COALESCE(points, 0) * 0.01, 0.20 * sub) ELSE 0 END AS discount
  FROM s
), u AS (
  SELECT *, COALESCE(tip_amount, COALESCE(tip_percent, 0) * 0.01 * (sub + tax + fee)) AS tip FROM t
)
SELECT id AS order_id, CAST(sub AS DECIMAL(18,4)) AS sub, CAST(tax AS DECIMAL(18,4)) AS tax,
       CAST(fee AS DECIMAL(18,4)) AS fee, CAST(tip AS DECIMAL(18,4)) AS tip,
       CAST(discount AS DECIMAL(18,4)) AS discount,
       CAST(sub + tax + fee + tip - discount AS DECIMAL(18,4)) AS total
FROM u

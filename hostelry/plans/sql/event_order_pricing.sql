-- Event ticket totals: subtotal, 5% fee and 8% tax on the subtotal, points capped at 15%.
WITH li AS (
  SELECT o.id, x.l.item_id AS item_id, x.l.quantity AS quantity
  FROM guest_orders o, unnest(o.lines) AS x(l)
), s AS (
  SELECT o.id, o.points, o.use_points,
         CAST(COALESCE(SUM(c.price * li.quantity), 0) AS DECIMAL(18,2)) AS sub
  FROM guest_orders o LEFT JOIN li ON li.id = o.id LEFT JOIN catalog c ON c.id = li.item_id
  WHERE o.channel = 'events'
  GROUP BY ALL
), t AS (
  SELECT *, sub * 0.05 AS fee, sub * 0.08 AS tax,
         CASE WHEN use_points THEN least(COALESCE(points, 0) * 0.01, 0.15 * sub) ELSE 0 END AS discount
  FROM s
)
SELECT id AS order_id, CAST(sub AS DECIMAL(18,4)) AS sub, CAST(fee AS DECIMAL(18,4)) AS fee,
       CAST(tax AS DECIMAL(18,4)) AS tax, CAST(discount AS DECIMAL(18,4)) AS discount,
       CAST(sub + fee + tax - discount AS DECIMAL(18,4)) AS total
FROM t

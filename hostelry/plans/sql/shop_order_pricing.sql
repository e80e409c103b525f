-- Shop totals: subtotal, 8% tax, shipping by method (free from 100), points capped at 20%, delivery date.
WITH li AS (
  SELECT o.id, x.l.item_id AS item_id, x.l.quantity AS quantity
  FROM guest_orders o, unnest(o.lines) AS x(l)
), s AS (
  SELECT o.id, o.points, o.use_points, o.shipping_method, o.placed_at,
         CAST(COALESCE(SUM(c.price * li.quantity), 0) AS DECIMAL(18,2)) AS sub
  FROM guest_orders o LEFT JOIN li ON li.id = o.id LEFT JOIN catalog c ON c.id = li.item_id
  WHERE o.channel = 'shop'
  GROUP BY ALL
), t AS (
  SELECT *, sub * 0.08 AS tax,
         CASE WHEN sub >= 100 THEN 0 WHEN shipping_method = 'express' THEN 15
              WHEN shipping_method = 'overnight' THEN 25 ELSE 0 END AS shipping,
         CASE WHEN use_points THEN least(COALESCE(points, 0) * 0.01, 0.20 * sub) ELSE 0 END AS discount
  FROM s
)
SELECT id AS order_id, CAST(sub AS DECIMAL(18,4)) AS sub, CAST(tax AS DECIMAL(18,4)) AS tax,
       CAST(shipping AS DECIMAL(18,4)) AS shipping, CAST(discount AS DECIMAL(18,4)) AS discount,
       CAST(sub + tax + shipping - discount AS DECIMAL(18,4)) AS total,
       CAST(CAST(placed_at AS DATE) + CASE shipping_method WHEN 'standard' THEN 5 WHEN 'express' THEN 2
            WHEN 'overnight' THEN 1 WHEN 'pickup' THEN 1 END AS DATE) AS delivery_date
FROM t

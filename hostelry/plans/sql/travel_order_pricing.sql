-- Travel totals: optional insurance and photo package, 8% tax on everything, points capped at 20%.
WITH li AS (
  SELECT o.id, x.l.item_id AS item_id, x.l.quantity AS quantity
  FROM guest_orders o, unnest(o.lines) AS x(l)
), s AS (
  SELECT o.id, o.points, o.use_points, o.insurance, o.photo_package,
         CAST(COALESCE(SUM(c.price * li.quantity), 0) AS DECIMAL(18,2)) AS sub
  FROM guest_orders o LEFT JOIN li ON li.id = o.id LEFT JOIN catalog c ON c.id = li.item_id
  WHERE o.channel = 'travel'
  GROUP BY ALL
), t AS (
  SELECT *, (CASE WHEN insurance THEN sub * 0.08 ELSE 0 END) + (CASE WHEN photo_package THEN 75 ELSE 0 END) AS add_ons,
         CASE WHEN use_points THEN least(COALESCE(points, 0) * 0.01, 0.20 * sub) ELSE 0 END AS discount
  FROM s
)
SELECT id AS order_id, CAST(sub AS DECIMAL(18,4)) AS sub, CAST(add_ons AS DECIMAL(18,4)) AS add_ons,
       CAST((sub + add_ons) * 0.08 AS DECIMAL(18,4)) AS tax, CAST(discount AS DECIMAL(18,4)) AS discount,
       CAST(sub + add_ons + (sub + add_ons) * 0.08 - discount AS DECIMAL(18,4)) AS total
FROM t

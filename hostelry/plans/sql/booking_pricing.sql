-- Room booking totals: stay subtotal, whole-unit 15% tax, untaxed add-ons, points capped at 15%.
WITH s AS (
  SELECT o.id, o.points, o.use_points, o.add_on_ids,
         CAST((CASE WHEN c.id IS NULL THEN 0 ELSE COALESCE(c.price, 0) END)
              * COALESCE(CAST(ceil((epoch_us(o.check_out) - epoch_us(o.check_in)) / 86400000000.0) AS BIGINT), 0)
              AS DECIMAL(18,2)) AS sub
  FROM guest_orders o LEFT JOIN catalog c ON c.id = o.room_id
  WHERE o.channel = 'rooms'
), a AS (
  SELECT s.id, SUM(c.price) AS add_ons
  FROM s, unnest(list_distinct(s.add_on_ids)) AS x(aid) JOIN catalog c ON c.id = x.aid
  GROUP BY s.id
), p AS (
  SELECT s.id, s.sub, CAST(floor(s.sub * 0.15 + 0.5) AS DECIMAL(18,2)) AS tax,
         CAST(COALESCE(a.add_ons, 0) AS DECIMAL(18,2)) AS add_ons,
         CASE WHEN s.use_points THEN least(COALESCE(s.points, 0) * 0.01, 0.15 * s.sub) ELSE 0 END AS exact, CAST(exact AS DECIMAL(18,2)) AS discount
  FROM s LEFT JOIN a ON a.id = s.id
)
SELECT id AS order_id, sub, tax, add_ons, discount,
       CAST(sub + tax + add_ons - discount AS DECIMAL(18,2)) AS total,
       CAST(floor(exact * 100) AS BIGINT) AS points_used,
       CAST(floor((sub + tax + add_ons - discount) / 10 + 0.5) AS BIGINT) AS points_earned
FROM p

-- Orders, spend, complaints, reviews and last activity per guest account.
WITH li AS (
  SELECT o.id, x.l.item_id AS item_id, x.l.quantity AS quantity FROM guest_orders o, unnest(o.lines) AS x(l)
), lines AS (
  SELECT li.id, sum(c.price * li.quantity) AS rev FROM li JOIN catalog c ON c.id = li.item_id GROUP BY li.id
), rev AS (
  SELECT o.guest_id, CASE WHEN o.channel = 'rooms' THEN
           (CASE WHEN c.id IS NULL THEN 0 ELSE coalesce(c.price, 0) END)
           * coalesce(CAST(ceil((epoch_us(o.check_out) - epoch_us(o.check_in)) / 86400000000.0) AS BIGINT), 0)
         ELSE coalesce(l.rev, 0) END AS rev
  FROM guest_orders o LEFT JOIN catalog c ON c.id = o.room_id AND o.channel = 'rooms' LEFT JOIN lines l ON l.id = o.id
  WHERE o.status IS DISTINCT FROM 'cancelled'
), s AS (SELECT guest_id, count(*) AS orders, sum(rev) AS spend FROM rev GROUP BY 1),
lo AS (SELECT guest_id, max(placed_at) AS t FROM guest_orders GROUP BY 1),
c AS (SELECT user_id, count(*) AS n, max(created_at) AS t FROM complaints GROUP BY 1),
a AS (SELECT actor_id, count(DISTINCT target_id) FILTER (WHERE kind = 'review') AS reviews, max(ts) AS t FROM app_actions GROUP BY 1)
SELECT p.user_id AS guest_id, coalesce(s.orders, 0) AS orders, CAST(coalesce(s.spend, 0) AS DECIMAL(18,2)) AS spend,
       coalesce(c.n, 0) AS complaints, coalesce(a.reviews, 0) AS reviews,
       greatest(lo.t, c.t, a.t) AS last_activity
FROM user_profiles p LEFT JOIN s ON s.guest_id = p.user_id LEFT JOIN lo ON lo.guest_id = p.user_id
LEFT JOIN c ON c.user_id = p.user_id LEFT JOIN a ON a.actor_id = p.user_id
WHERE p.role = 'guest'

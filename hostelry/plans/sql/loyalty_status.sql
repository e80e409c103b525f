-- Balance, lifetime points, tier and progress per member (tiers 0 / 10 000 / 15 000).
WITH li AS (
  SELECT o.id, x.l.item_id AS item_id, x.l.quantity AS quantity FROM guest_orders o, unnest(o.lines) AS x(l)
), lines AS (
  SELECT li.id, sum(c.price * li.quantity) AS rev FROM li JOIN catalog c ON c.id = li.item_id GROUP BY li.id
), o AS (
  SELECT o.id, o.guest_id, o.channel, o.placed_at, o.use_points, o.points,
         CAST(CASE WHEN o.channel = 'rooms' THEN
           (CASE WHEN c.id IS NULL THEN 0 ELSE coalesce(c.price, 0) END)
           * coalesce(CAST(ceil((epoch_us(o.check_out) - epoch_us(o.check_in)) / 86400000000.0) AS BIGINT), 0)
         ELSE coalesce(l.rev, 0) END AS DECIMAL(18,2)) AS rev
  FROM guest_orders o LEFT JOIN catalog c ON c.id = o.room_id AND o.channel = 'rooms' LEFT JOIN lines l ON l.id = o.id
  WHERE o.guest_id IS NOT NULL AND o.status IS DISTINCT FROM 'cancelled' AND o.channel IN ('rooms', 'dining', 'events')
), a AS (SELECT DISTINCT ON (action_id) * FROM app_actions),
e AS (
  SELECT guest_id AS member_id, CAST(floor(rev * CASE channel WHEN 'rooms' THEN 10 WHEN 'dining' THEN 5 ELSE 6 END) AS BIGINT) AS points FROM o
  UNION ALL
  SELECT guest_id, -CAST(floor(100 * least(coalesce(points, 0) * 0.01, CASE channel WHEN 'dining' THEN 0.20 ELSE 0.15 END * rev)) AS BIGINT)
  FROM o WHERE use_points
  UNION ALL
  SELECT actor_id, 200 FROM a WHERE kind = 'review' AND TRY_CAST(json_extract_string(payload, '$.photos') AS BIGINT) >= 1
  UNION ALL
  SELECT actor_id, 1000 FROM (SELECT DISTINCT actor_id FROM a WHERE kind = 'signup' AND actor_id IS NOT NULL)
  UNION ALL
  SELECT actor_id, 1000 FROM a WHERE kind = 'referral'
    AND json_extract_string(payload, '$.friend_user_id') IN (SELECT guest_id FROM guest_orders WHERE status IS DISTINCT FROM 'cancelled')
), b AS (
  SELECT member_id, sum(points) AS balance, coalesce(sum(points) FILTER (WHERE points > 0), 0) AS lifetime
  FROM e WHERE member_id IS NOT NULL GROUP BY member_id
)
SELECT member_id, balance, lifetime, CAST(balance * 0.01 AS DECIMAL(18,2)) AS cash_value,
       CASE WHEN balance >= 15000 THEN 'Platinum Special' WHEN balance >= 10000 THEN 'Gold Special' ELSE 'Member' END AS tier,
       CASE WHEN balance >= 15000 THEN NULL WHEN balance >= 10000 THEN 15000 ELSE 10000 END AS next_threshold,
       CASE WHEN balance >= 15000 THEN NULL WHEN balance >= 10000 THEN 15000 - balance ELSE 10000 - balance END AS points_to_next,
       CASE WHEN balance >= 15000 THEN NULL WHEN balance >= 10000 THEN balance / 15000 ELSE balance / 10000 END AS progress
FROM b

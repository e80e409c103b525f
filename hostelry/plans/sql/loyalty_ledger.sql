-- Points ledger with running balance per member.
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
  SELECT guest_id AS member_id, id AS source_id, 'earn' AS kind,
         CAST(floor(rev * CASE channel WHEN 'rooms' THEN 10 WHEN 'dining' THEN 5 ELSE 6 END) AS BIGINT) AS points, placed_at AS ts FROM o
  UNION ALL
  SELECT guest_id, id, 'redeem', -CAST(floor(100 * least(coalesce(points, 0) * 0.01,
         CASE channel WHEN 'dining' THEN 0.20 ELSE 0.15 END * rev)) AS BIGINT), placed_at FROM o WHERE use_points
  UNION ALL
  SELECT actor_id, action_id, 'photo_review', 200, ts FROM a
  WHERE kind = 'review' AND TRY_CAST(json_extract_string(payload, '$.photos') AS BIGINT) >= 1
  UNION ALL
  SELECT actor_id, action_id, 'welcome', 1000, ts FROM a WHERE kind = 'signup' AND actor_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY actor_id ORDER BY ts, seq) = 1
  UNION ALL
  SELECT actor_id, action_id, 'referral', 1000, ts FROM a WHERE kind = 'referral'
    AND json_extract_string(payload, '$.friend_user_id') IN (SELECT guest_id FROM guest_orders WHERE status IS DISTINCT FROM 'cancelled')
), f AS (SELECT * FROM e WHERE member_id IS NOT NULL AND NOT (kind = 'redeem' AND points = 0))
SELECT member_id, source_id, kind, points, ts,
       sum(points) OVER (PARTITION BY member_id ORDER BY ts, kind, source_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
FROM f

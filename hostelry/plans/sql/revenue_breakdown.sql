-- Revenue and share by channel and source, channel subtotals and total (cancelled excluded).
WITH li AS (
  SELECT o.id, x.l.item_id AS item_id, x.l.quantity AS quantity FROM guest_orders o, unnest(o.lines) AS x(l)
), lines AS (
  SELECT li.id, sum(c.price * li.quantity) AS rev FROM li JOIN catalog c ON c.id = li.item_id GROUP BY li.id
), r AS (
  SELECT o.channel, o.source,
         CASE WHEN o.channel = 'rooms' THEN
           (CASE WHEN c.id IS NULL THEN 0 ELSE coalesce(c.price, 0) END)
           * coalesce(CAST(ceil((epoch_us(o.check_out) - epoch_us(o.check_in)) / 86400000000.0) AS BIGINT), 0)
         ELSE coalesce(l.rev, 0) END AS rev
  FROM guest_orders o LEFT JOIN catalog c ON c.id = o.room_id AND o.channel = 'rooms'
  LEFT JOIN lines l ON l.id = o.id
  WHERE o.status IS DISTINCT FROM 'cancelled'
), g AS (
  SELECT CAST(grouping(channel, source) AS INTEGER) AS gid, channel, source, count(*) AS orders, sum(rev) AS revenue
  FROM r GROUP BY ROLLUP (channel, source)
)
SELECT CASE gid WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS level, channel, source, orders,
       CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CASE WHEN (SELECT sum(rev) FROM r) <> 0 THEN CAST(revenue AS DOUBLE) / CAST((SELECT sum(rev) FROM r) AS DOUBLE) END AS share
FROM g

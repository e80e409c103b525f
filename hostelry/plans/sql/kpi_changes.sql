-- KPIs for 7/30/90/365 days before 2026-06-01 against the period before.
WITH li AS (
  SELECT o.id, x.l.item_id AS item_id, x.l.quantity AS quantity FROM guest_orders o, unnest(o.lines) AS x(l)
), lines AS (
  SELECT li.id, sum(c.price * li.quantity) AS rev FROM li JOIN catalog c ON c.id = li.item_id GROUP BY li.id
), f AS (
  SELECT o.placed_at AS t,
         CAST(CASE WHEN o.channel = 'rooms' THEN
           (CASE WHEN c.id IS NULL THEN 0 ELSE coalesce(c.price, 0) END)
           * coalesce(CAST(ceil((epoch_us(o.check_out) - epoch_us(o.check_in)) / 86400000000.0) AS BIGINT), 0)
         ELSE coalesce(l.rev, 0) END AS DOUBLE) AS revenue, 1.0 AS orders, 0.0 AS complaints
  FROM guest_orders o LEFT JOIN catalog c ON c.id = o.room_id AND o.channel = 'rooms' LEFT JOIN lines l ON l.id = o.id
  WHERE o.status IS DISTINCT FROM 'cancelled'
  UNION ALL SELECT created_at, 0.0, 0.0, 1.0 FROM complaints
), w AS (SELECT unnest([7, 30, 90, 365]) AS days), k AS (SELECT unnest(['revenue', 'orders', 'complaints']) AS kpi),
v AS (
  SELECT k.kpi, w.days,
    coalesce(sum(CASE k.kpi WHEN 'revenue' THEN f.revenue WHEN 'orders' THEN f.orders ELSE f.complaints END)
      FILTER (WHERE f.t >= TIMESTAMPTZ '2026-06-01 00:00:00+00' - to_days(w.days) AND f.t < TIMESTAMPTZ '2026-06-01 00:00:00+00'), 0) AS current,
    coalesce(sum(CASE k.kpi WHEN 'revenue' THEN f.revenue WHEN 'orders' THEN f.orders ELSE f.complaints END)
      FILTER (WHERE f.t >= TIMESTAMPTZ '2026-06-01 00:00:00+00' - to_days(2 * w.days)
              AND f.t < TIMESTAMPTZ '2026-06-01 00:00:00+00' - to_days(w.days)), 0) AS previous
  FROM k, w, f GROUP BY k.kpi, w.days
)
SELECT kpi, days, current, previous, current - previous AS change,
       CASE WHEN previous <> 0 THEN 100.0 * (current - previous) / previous END AS pct_change,
       CASE WHEN current > previous THEN 'up' WHEN current < previous THEN 'down' ELSE 'flat' END AS direction
FROM v

-- Tickets sold, seats left and fill rate per event.
WITH s AS (
  SELECT x.l.item_id AS item_id, sum(x.l.quantity) AS sold
  FROM guest_orders o, unnest(o.lines) AS x(l)
  WHERE o.channel = 'events' AND o.status IS DISTINCT FROM 'cancelled' GROUP BY 1
)
SELECT c.id AS event_id, c.event_date, c.capacity, coalesce(s.sold, 0) AS sold, c.capacity - coalesce(s.sold, 0) AS seats_left,
       CASE WHEN c.capacity <> 0 THEN coalesce(s.sold, 0) / c.capacity END AS fill_rate
FROM catalog c LEFT JOIN s ON s.item_id = c.id WHERE c.channel = 'events'

-- Item count and subtotal of every non-room order's cart lines.
WITH li AS (
  SELECT o.id, x.l.item_id AS item_id, x.l.quantity AS quantity
  FROM guest_orders o, unnest(o.lines) AS x(l)
)
SELECT o.id AS order_id,
       CAST(COALESCE(SUM(li.quantity), 0) AS BIGINT) AS items,
       CAST(COALESCE(SUM(c.price * li.quantity), 0) AS DECIMAL(18,2)) AS subtotal
FROM guest_orders o
LEFT JOIN li ON li.id = o.id
LEFT JOIN catalog c ON c.id = li.item_id
WHERE o.channel IS DISTINCT FROM 'rooms'
GROUP BY o.id

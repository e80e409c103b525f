-- Pairs of catalog items in the same baskets, with shares and lift.
WITH b AS (
  SELECT DISTINCT o.id, x.l.item_id AS item FROM guest_orders o, unnest(o.lines) AS x(l)
  WHERE o.channel <> 'rooms' AND o.status IS DISTINCT FROM 'cancelled' AND x.l.quantity >= 1 AND x.l.item_id IN (SELECT id FROM catalog)
), n AS (SELECT item, count(*) AS n FROM b GROUP BY item), t AS (SELECT count(DISTINCT id) AS t FROM b)
SELECT a.item AS item_a, c.item AS item_b, count(*) AS baskets, count(*) / na.n AS share_a, count(*) / nb.n AS share_b,
       count(*) * CAST(t AS DOUBLE) / (CAST(na.n AS DOUBLE) * nb.n) AS lift
FROM b a JOIN b c ON c.id = a.id AND a.item < c.item JOIN n na ON na.item = a.item JOIN n nb ON nb.item = c.item, t
GROUP BY a.item, c.item, na.n, nb.n, t

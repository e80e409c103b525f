-- Carts that hold items after a replay of their events and have no checkout from their last event on.
WITH RECURSIVE a AS (
  SELECT DISTINCT ON (action_id) * FROM app_actions
  WHERE kind IN ('cart_add', 'cart_remove', 'cart_set', 'cart_delete', 'cart_clear') AND target_id IS NOT NULL
), items AS (
  SELECT DISTINCT target_id AS cart_id, json_extract_string(payload, '$.item_id') AS item_id
  FROM a WHERE kind <> 'cart_clear'
), ev AS (
  SELECT i.cart_id, i.item_id, a.ts, a.seq, a.kind,
         TRY_CAST(json_extract_string(a.payload, '$.quantity') AS BIGINT) AS q
  FROM items i JOIN a ON a.target_id IS NOT DISTINCT FROM i.cart_id
   AND (a.kind = 'cart_clear' OR json_extract_string(a.payload, '$.item_id') IS NOT DISTINCT FROM i.item_id)
), o AS (
  SELECT *, row_number() OVER (PARTITION BY cart_id, item_id ORDER BY ts, seq) AS rn FROM ev
), f(cart_id, item_id, rn, qty) AS (
  SELECT cart_id, item_id, 0, CAST(0 AS BIGINT) FROM items
  UNION ALL
  SELECT f.cart_id, f.item_id, o.rn,
         CASE o.kind WHEN 'cart_add' THEN f.qty + 1 WHEN 'cart_remove' THEN greatest(f.qty - 1, 0)
                     WHEN 'cart_set' THEN greatest(coalesce(o.q, 0), 0) ELSE 0 END
  FROM f JOIN o ON o.cart_id IS NOT DISTINCT FROM f.cart_id AND o.item_id IS NOT DISTINCT FROM f.item_id
   AND o.rn = f.rn + 1
), last AS (
  SELECT cart_id, item_id, qty FROM f QUALIFY rn = max(rn) OVER (PARTITION BY cart_id, item_id)
), ends AS (
  SELECT DISTINCT ON (target_id) target_id AS cart_id, actor_id, ts FROM a ORDER BY target_id, ts DESC, seq DESC
)
SELECT e.cart_id, e.actor_id, e.ts AS last_event, CAST(sum(l.qty) AS BIGINT) AS items,
       CAST(coalesce(sum(l.qty * c.price), 0) AS DECIMAL(18,2)) AS value
FROM last l JOIN ends e ON e.cart_id = l.cart_id LEFT JOIN catalog c ON c.id = l.item_id
WHERE l.qty > 0 AND NOT EXISTS (SELECT 1 FROM guest_orders o WHERE o.cart_id = e.cart_id AND o.placed_at >= e.ts)
GROUP BY ALL

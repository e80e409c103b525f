-- Promo-code matching, checks and capped discount or points multiplier per order.
WITH li AS (
  SELECT o.id, x.l.item_id AS item_id, x.l.quantity AS quantity FROM guest_orders o, unnest(o.lines) AS x(l)
), lines AS (
  SELECT li.id, sum(c.price * li.quantity) AS rev FROM li JOIN catalog c ON c.id = li.item_id GROUP BY li.id
), o AS (
  SELECT o.id, o.channel, o.placed_at, lower(regexp_replace(o.promo_code, '^\s+|\s+$', '', 'g')) AS code,
         CASE WHEN o.channel = 'rooms' THEN
           (CASE WHEN c.id IS NULL THEN 0 ELSE coalesce(c.price, 0) END)
           * coalesce(CAST(ceil((epoch_us(o.check_out) - epoch_us(o.check_in)) / 86400000000.0) AS BIGINT), 0)
         ELSE coalesce(l.rev, 0) END AS sub
  FROM guest_orders o LEFT JOIN catalog c ON c.id = o.room_id AND o.channel = 'rooms' LEFT JOIN lines l ON l.id = o.id
  WHERE o.promo_code IS NOT NULL
), f AS (
  SELECT lower(regexp_replace(offer.code, '^\s+|\s+$', '', 'g')) AS code, arg_min_null(id, id) AS offer_id
  FROM catalog WHERE offer IS NOT NULL GROUP BY 1
), m AS (
  SELECT o.*, f.offer_id, c.category, c.offer AS f FROM o LEFT JOIN f ON f.code = o.code LEFT JOIN catalog c ON c.id = f.offer_id
), r AS (
  SELECT *, CASE WHEN offer_id IS NULL THEN 'unknown_code'
                 WHEN NOT coalesce(category = 'all' OR category = channel, false) THEN 'wrong_category'
                 WHEN NOT coalesce(placed_at < CAST(f.valid_until AS TIMESTAMPTZ), false) THEN 'expired'
                 WHEN sub < f.min_spend THEN 'below_min_spend' END AS reason
  FROM m
)
SELECT id AS order_id, offer_id, reason IS NULL AS applied, reason,
       CAST(CASE WHEN reason IS NULL THEN coalesce(
         CASE WHEN f.discount_type = 'percentage' THEN least(sub * f.discount_value / 100, coalesce(f.max_discount, sub * f.discount_value / 100))
              WHEN f.discount_type = 'fixed' THEN least(f.discount_value, coalesce(f.max_discount, f.discount_value)) END, 0)
         ELSE 0 END AS DECIMAL(18,4)) AS discount,
       CASE WHEN reason IS NULL AND f.discount_type = 'points_multiplier' THEN coalesce(f.points_multiplier, 1.0) ELSE 1.0 END AS multiplier
FROM r

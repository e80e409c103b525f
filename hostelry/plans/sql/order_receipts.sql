-- One receipt per order with its confirmation code from the placement time in epoch milliseconds.
SELECT id AS order_id, channel,
       CASE channel
         WHEN 'rooms' THEN 'SH' || right(CAST(epoch_us(placed_at) // 1000 AS VARCHAR), 8)
         WHEN 'dining' THEN 'SH' || right(CAST(epoch_us(placed_at) // 1000 AS VARCHAR), 6)
         WHEN 'shop' THEN 'SH' || right(CAST(epoch_us(placed_at) // 1000 AS VARCHAR), 6)
         WHEN 'events' THEN 'EVT' || right(CAST(epoch_us(placed_at) // 1000 AS VARCHAR), 6)
         WHEN 'travel' THEN 'TRV' || right(CAST(epoch_us(placed_at) // 1000 AS VARCHAR), 6)
       END AS receipt_code,
       CASE WHEN payment_method = 'card' THEN card_last4 END AS card_last4
FROM guest_orders

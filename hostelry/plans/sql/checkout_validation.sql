-- Missing checkout fields per order, in display order.
WITH e AS (
  SELECT id, list_filter([
    CASE WHEN coalesce(contact.first_name, '') = '' THEN 'first_name' END,
    CASE WHEN coalesce(contact.last_name, '') = '' THEN 'last_name' END,
    CASE WHEN coalesce(contact.email, '') = '' THEN 'email' END,
    CASE WHEN coalesce(contact.phone, '') = '' THEN 'phone' END,
    CASE WHEN channel = 'dining' AND order_type = 'room_service' AND coalesce(room_number, '') = '' THEN 'room_number' END,
    CASE WHEN channel = 'shop' AND coalesce(address.street, '') = '' THEN 'street' END,
    CASE WHEN channel = 'shop' AND coalesce(address.city, '') = '' THEN 'city' END,
    CASE WHEN channel = 'shop' AND coalesce(address.state, '') = '' THEN 'state' END,
    CASE WHEN channel = 'shop' AND coalesce(address.zip, '') = '' THEN 'zip' END,
    CASE WHEN channel IN ('shop', 'events', 'travel') AND coalesce(len(lines), 0) = 0 THEN 'cart' END,
    CASE WHEN channel IN ('shop', 'events', 'travel') AND payment_method = 'card' AND card_complete IS NOT TRUE THEN 'card' END
  ], lambda x: x IS NOT NULL) AS errors FROM guest_orders
)
SELECT id AS order_id, len(errors) = 0 AS valid, errors FROM e

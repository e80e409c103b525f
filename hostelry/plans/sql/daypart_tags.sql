-- Day part and running promotion of each order in America/Los_Angeles time.
WITH l AS (
  SELECT id, hour(timezone('America/Los_Angeles', placed_at)) AS h, minute(timezone('America/Los_Angeles', placed_at)) AS m
  FROM guest_orders
)
SELECT id AS order_id, CASE WHEN h < 12 THEN 'morning' WHEN h < 17 THEN 'afternoon' ELSE 'evening' END AS daypart,
       CASE WHEN h >= 11 AND h < 15 THEN 'lunch' WHEN h >= 17 AND h < 23 THEN 'evening' END AS promotion,
       CAST(CASE WHEN h >= 11 AND h < 15 THEN (15 - h) * 60 - m WHEN h >= 17 AND h < 23 THEN (23 - h) * 60 - m END AS INTEGER) AS minutes_left
FROM l

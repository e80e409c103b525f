-- Front-desk snapshot of 2026-03-01 for 250 rooms.
WITH r AS (
  SELECT status, source, CAST(check_in AS DATE) AS ci, CAST(check_out AS DATE) AS co,
         status NOT IN ('cancelled', 'no_show') AS stayed
  FROM guest_orders WHERE channel = 'rooms'
)
SELECT count(*) FILTER (WHERE stayed AND ci <= DATE '2026-03-01' AND DATE '2026-03-01' < co) AS occupied,
       250 - count(*) FILTER (WHERE stayed AND ci <= DATE '2026-03-01' AND DATE '2026-03-01' < co) AS available,
       count(*) FILTER (WHERE stayed AND ci = DATE '2026-03-01') AS check_ins,
       count(*) FILTER (WHERE stayed AND co = DATE '2026-03-01') AS check_outs,
       count(*) FILTER (WHERE stayed AND ci = DATE '2026-03-01' AND source = 'walk_in') AS walk_ins,
       count(*) FILTER (WHERE status = 'cancelled' AND ci = DATE '2026-03-01') AS cancellations
FROM r

-- Offer validity and floored time left at 2026-01-15T12:00:00Z.
WITH o AS (
  SELECT id, offer.code AS code, offer.valid_until AS vu,
         epoch_ms(offer.ends_at) - epoch_ms(TIMESTAMPTZ '2026-01-15 12:00:00+00') AS r
  FROM catalog WHERE offer IS NOT NULL
)
SELECT id, code, coalesce(CAST(vu AS TIMESTAMP) > TIMESTAMP '2026-01-15 12:00:00', false) AS valid,
       CASE WHEN r > 0 THEN floor(r / 86400000) END AS days,
       CASE WHEN r > 0 THEN floor(r / 3600000) % 24 END AS hours,
       CASE WHEN r > 0 THEN floor(r / 60000) % 60 END AS minutes
FROM o

-- Unresolved complaints at 2026-06-01 by type and age bucket.
WITH c AS (
  SELECT complaint_type, (epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(created_at)) / 3600000000.0 AS age
  FROM complaints WHERE status IN ('open', 'acknowledged') AND created_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'
)
SELECT complaint_type, CASE WHEN age >= 168 THEN 'over_7d' WHEN age >= 72 THEN '3_7d' WHEN age >= 24 THEN '1_3d' ELSE 'under_1d' END AS age_bucket,
       count(*) AS complaints, max(age) AS oldest_hours
FROM c GROUP BY ALL

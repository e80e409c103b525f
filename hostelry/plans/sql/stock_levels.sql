-- Stock percentage and four-level label per stocked catalog item.
WITH s AS (
  SELECT id, CASE WHEN max_availability <> 0 THEN 100.0 * availability / max_availability END AS pct
  FROM catalog WHERE availability IS NOT NULL AND max_availability IS NOT NULL
)
SELECT id, pct, CASE WHEN pct IS NULL THEN 'good' WHEN pct = 0 THEN 'out' WHEN pct < 25 THEN 'low'
                     WHEN pct < 50 THEN 'medium' ELSE 'good' END AS level
FROM s

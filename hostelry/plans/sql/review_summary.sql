-- Review count, mean, star shares and recommendation rate.
WITH r AS (
  SELECT TRY_CAST(json_extract_string(payload, '$.rating') AS INTEGER) AS rating
  FROM app_actions WHERE kind = 'review' AND target_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY seq) = 1
), v AS (SELECT rating FROM r WHERE rating BETWEEN 1 AND 5)
SELECT count(*) AS reviews, avg(rating) AS mean,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE rating = 1) / count(*) END AS pct_1,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE rating = 2) / count(*) END AS pct_2,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE rating = 3) / count(*) END AS pct_3,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE rating = 4) / count(*) END AS pct_4,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE rating = 5) / count(*) END AS pct_5,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE rating >= 4) / count(*) END AS recommend_pct
FROM v

-- Reviews ranked by distinct helpful votes, ties by review id.
WITH r AS (
  SELECT target_id AS review_id, TRY_CAST(json_extract_string(payload, '$.rating') AS INTEGER) AS rating
  FROM app_actions WHERE kind = 'review' AND target_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY seq) = 1
), h AS (SELECT target_id, count(DISTINCT action_id) AS n FROM app_actions WHERE kind = 'review_helpful' GROUP BY 1)
SELECT review_id, rating, coalesce(h.n, 0) AS helpful,
       row_number() OVER (ORDER BY coalesce(h.n, 0) DESC, review_id ASC) AS position
FROM r LEFT JOIN h ON h.target_id = r.review_id

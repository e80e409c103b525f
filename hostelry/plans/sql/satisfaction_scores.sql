-- Mean rating per feedback section against a 4.5 target.
WITH f AS (
  SELECT DISTINCT ON (action_id) json_extract_string(payload, '$.section') AS section,
         TRY_CAST(json_extract_string(payload, '$.rating') AS INTEGER) AS rating
  FROM app_actions WHERE kind = 'feedback'
)
SELECT section, count(*) AS responses, avg(rating) AS mean, avg(rating) - 4.5 AS gap, 100.0 * avg(rating) / 5 AS score_pct
FROM f WHERE rating BETWEEN 1 AND 5 GROUP BY section

-- Feedback classified by rating, anonymous contacts blanked.
WITH f AS (
  SELECT DISTINCT ON (action_id) action_id, payload FROM app_actions WHERE kind = 'feedback'
), p AS (
  SELECT action_id, json_extract_string(payload, '$.section') AS section,
         TRY_CAST(json_extract_string(payload, '$.rating') AS INTEGER) AS rating,
         json_extract_string(payload, '$.name') AS name, json_extract_string(payload, '$.email') AS email,
         coalesce(TRY_CAST(json_extract_string(payload, '$.is_anonymous') AS BOOLEAN), false) AS anon
  FROM f
)
SELECT action_id, section, rating, coalesce(rating <> 0, false) AS accepted,
       CASE WHEN coalesce(rating <> 0, false) THEN CASE WHEN rating >= 4 THEN 'positive' WHEN rating <= 2 THEN 'negative' ELSE 'suggestion' END END AS feedback_type,
       CASE WHEN coalesce(rating <> 0, false) AND rating BETWEEN 1 AND 5 THEN ['Very Poor', 'Poor', 'Fair', 'Good', 'Excellent'][rating] END AS label,
       CASE WHEN anon THEN '' ELSE name END AS name, CASE WHEN anon THEN '' ELSE email END AS email
FROM p

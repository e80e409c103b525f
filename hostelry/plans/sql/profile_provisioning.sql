-- Profiles for signed-up accounts (latest sign-up per account).
WITH s AS (
  SELECT actor_id, payload FROM (SELECT DISTINCT ON (action_id) * FROM app_actions WHERE kind = 'signup' AND actor_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY actor_id ORDER BY ts DESC, seq DESC) = 1
), r AS (
  SELECT actor_id, payload, CASE WHEN json_extract_string(payload, '$.role') IN ('guest', 'manager', 'service_provider')
                                 THEN json_extract_string(payload, '$.role') ELSE 'guest' END AS role FROM s
)
SELECT actor_id AS user_id, actor_id IN (SELECT user_id FROM user_profiles WHERE user_id IS NOT NULL) AS had_profile, role,
       coalesce(json_extract_string(payload, '$.first_name'), '') AS first_name,
       coalesce(json_extract_string(payload, '$.last_name'), '') AS last_name,
       coalesce(json_extract_string(payload, '$.email'), '') AS email, coalesce(json_extract_string(payload, '$.phone'), '') AS phone,
       CASE WHEN role = 'service_provider' THEN json_extract_string(payload, '$.service_type') END AS service_type,
       CASE WHEN role = 'service_provider' THEN json_extract_string(payload, '$.service_category') END AS service_category
FROM r

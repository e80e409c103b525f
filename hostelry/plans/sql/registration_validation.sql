-- Sign-up form checks per sign-up action.
WITH s AS (
  SELECT DISTINCT ON (action_id) action_id,
    json_extract_string(payload, '$.role') AS role, json_extract_string(payload, '$.service_type') AS st,
    json_extract_string(payload, '$.service_category') AS sc, json_extract_string(payload, '$.first_name') AS fn,
    json_extract_string(payload, '$.last_name') AS ln, json_extract_string(payload, '$.phone') AS ph,
    json_extract_string(payload, '$.email') AS em,
    TRY_CAST(json_extract_string(payload, '$.password_length') AS BIGINT) AS pl,
    TRY_CAST(json_extract_string(payload, '$.password_confirmed') AS BOOLEAN) AS pc
  FROM app_actions WHERE kind = 'signup'
), e AS (
  SELECT action_id, list_filter([
    CASE WHEN role IS NULL OR role = '' THEN 'role' END,
    CASE WHEN role = 'service_provider' AND (st IS NULL OR st = '') THEN 'service_type' END,
    CASE WHEN role = 'service_provider' AND (sc IS NULL OR sc = '') THEN 'service_category' END,
    CASE WHEN NOT coalesce(regexp_matches(fn, '\S'), false) THEN 'first_name' END,
    CASE WHEN NOT coalesce(regexp_matches(ln, '\S'), false) THEN 'last_name' END,
    CASE WHEN NOT coalesce(regexp_matches(ph, '\S'), false) THEN 'phone' END,
    CASE WHEN NOT coalesce(regexp_matches(em, '\S+@\S+\.\S+'), false) THEN 'email' END,
    CASE WHEN NOT coalesce(pl >= 8, false) THEN 'password' END,
    CASE WHEN NOT coalesce(pc, false) THEN 'confirm' END
  ], lambda x: x IS NOT NULL) AS errors FROM s
)
SELECT action_id, len(errors) = 0 AS valid, errors FROM e

-- Internal and external service profiles with their label (NULL parts written as 'null').
SELECT id AS profile_id, user_id, service_category AS category,
       coalesce(first_name, 'null') || ' ' || coalesce(last_name, 'null') || ' - ' || coalesce(service_type, 'null') AS label
FROM user_profiles WHERE service_category IN ('internal', 'external')

-- One card per account from its earliest profile; NULL text as ''.
SELECT user_id, coalesce(first_name, '') AS first_name, coalesce(last_name, '') AS last_name,
       coalesce(email, '') AS email, coalesce(phone, '') AS phone, coalesce(location, '') AS location,
       CAST(created_at AS DATE) AS member_since
FROM user_profiles
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at ASC NULLS LAST, id ASC) = 1

-- Intake checks, defaults and manager count per complaint form.
WITH e AS (
  SELECT id, priority, list_filter([
    CASE WHEN NOT coalesce(regexp_matches(guest_name, '\S'), false) THEN 'guest_name' END,
    CASE WHEN NOT coalesce(regexp_matches(email, '\S'), false) THEN 'email' END,
    CASE WHEN NOT coalesce(regexp_matches(room_number, '\S'), false) THEN 'room_number' END,
    CASE WHEN NOT coalesce(regexp_matches(description, '\S'), false) THEN 'description' END,
    CASE WHEN NOT coalesce(regexp_matches(complaint_type, '\S'), false) THEN 'complaint_type' END
  ], lambda x: x IS NOT NULL) AS errors FROM complaints
)
SELECT id, len(errors) = 0 AS accepted, errors, coalesce(priority, 'medium') AS priority,
       CASE WHEN len(errors) = 0 THEN 'open' END AS status,
       CASE WHEN len(errors) = 0 THEN (SELECT count(*) FROM user_profiles WHERE role = 'manager') ELSE 0 END AS managers
FROM e

-- Constraint violations per complaint.
WITH e AS (
  SELECT id, list_filter([
    CASE WHEN guest_name IS NULL THEN 'guest_name:not_null' END,
    CASE WHEN email IS NULL THEN 'email:not_null' END,
    CASE WHEN room_number IS NULL THEN 'room_number:not_null' END,
    CASE WHEN complaint_type IS NULL THEN 'complaint_type:not_null' END,
    CASE WHEN description IS NULL THEN 'description:not_null' END,
    CASE WHEN priority IS NULL THEN 'priority:not_null' END,
    CASE WHEN status IS NULL THEN 'status:not_null' END,
    CASE WHEN length(guest_name) > 255 THEN 'guest_name:length' END,
    CASE WHEN length(email) > 255 THEN 'email:length' END,
    CASE WHEN length(room_number) > 10 THEN 'room_number:length' END,
    CASE WHEN length(complaint_type) > 100 THEN 'complaint_type:length' END,
    CASE WHEN priority NOT IN ('low', 'medium', 'high', 'urgent') THEN 'priority:domain' END,
    CASE WHEN status NOT IN ('open', 'acknowledged', 'in_progress', 'resolved', 'closed') THEN 'status:domain' END
  ], lambda x: x IS NOT NULL) AS errors FROM complaints
)
SELECT id, len(errors) = 0 AS valid, errors FROM e

-- Constraint violations per task.
WITH e AS (
  SELECT id, list_filter([
    CASE WHEN title IS NULL THEN 'title:not_null' END,
    CASE WHEN description IS NULL THEN 'description:not_null' END,
    CASE WHEN priority IS NULL THEN 'priority:not_null' END,
    CASE WHEN status IS NULL THEN 'status:not_null' END,
    CASE WHEN created_by IS NULL THEN 'created_by:not_null' END,
    CASE WHEN length(title) > 255 THEN 'title:length' END,
    CASE WHEN length(assignee_name) > 255 THEN 'assignee_name:length' END,
    CASE WHEN length(estimated_time) > 50 THEN 'estimated_time:length' END,
    CASE WHEN priority NOT IN ('low', 'medium', 'high', 'urgent') THEN 'priority:domain' END,
    CASE WHEN status NOT IN ('todo', 'in_progress', 'in_review', 'completed') THEN 'status:domain' END,
    CASE WHEN category NOT IN ('operations', 'service', 'training', 'maintenance') THEN 'category:domain' END,
    CASE WHEN assigned_category NOT IN ('internal', 'external') THEN 'assigned_category:domain' END,
    CASE WHEN budget < 0 THEN 'budget:range' END
  ], lambda x: x IS NOT NULL) AS errors FROM tasks
)
SELECT id, len(errors) = 0 AS valid, errors FROM e

-- Task drafts prefilled from their complaint, with what is missing and the lowest profile their assignee text names.
WITH d AS (
  SELECT f.id AS draft_id, c.id AS complaint_id, coalesce(f.title, 'Address: ' || c.complaint_type || ' - ' || c.room_number) AS title,
         coalesce(f.description, c.description) AS description, coalesce(f.priority, c.priority) AS priority,
         f.assigned_category, f.assignee_text, f.budget_text
  FROM (SELECT id, unnest(task_draft) FROM portal_records WHERE kind = 'task_draft') f LEFT JOIN complaints c ON c.id = f.complaint_id
)
SELECT draft_id,
       list_filter([CASE WHEN coalesce(title, '') = '' THEN 'title' END, CASE WHEN coalesce(priority, '') = '' THEN 'priority' END,
                    CASE WHEN coalesce(assigned_category, '') = '' THEN 'assigned_category' END,
                    CASE WHEN coalesce(assignee_text, '') = '' THEN 'assignee_text' END], lambda x: x IS NOT NULL) AS errors,
       complaint_id, complaint_id IS NOT NULL AS is_from_complaint, title, description, priority,
       (SELECT min(u.id) FROM user_profiles u
        WHERE u.service_category = d.assigned_category AND u.service_category IN ('internal', 'external')
          AND (u.email = d.assignee_text OR coalesce(u.first_name, 'null') || ' ' || coalesce(u.last_name, 'null') || ' - '
               || coalesce(u.service_type, 'null') = d.assignee_text)) AS assigned_to,
       TRY_CAST(nullif(regexp_extract(budget_text, '^\s*([0-9]+(\.[0-9]+)?)', 1), '') AS DECIMAL(12,2)) AS budget
FROM d

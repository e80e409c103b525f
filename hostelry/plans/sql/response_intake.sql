-- Answers to known tasks; quote columns belong to proposals only.
SELECT r.id AS submission_id, r.action,
       CASE r.action WHEN 'decline' THEN r.reason WHEN 'propose' THEN r.notes END AS response_message,
       CASE WHEN r.action = 'propose' THEN t.created_by END AS manager_id,
       CASE WHEN r.action = 'propose' THEN TRY_CAST(nullif(regexp_extract(r.price, '^\s*([0-9]+(\.[0-9]+)?)', 1), '') AS DECIMAL(12,2)) END AS quoted_price,
       CASE WHEN r.action = 'propose' THEN r.timeline END AS proposed_timeline
FROM (SELECT id, unnest(response) FROM portal_records WHERE kind = 'response') r JOIN tasks t ON t.id = r.task_id
WHERE r.action IN ('accept', 'decline', 'propose')

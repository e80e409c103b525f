-- Each provider's todos newest first with the overdue flag at 2026-03-01T00:00:00Z.
SELECT id AS todo_id, provider_id,
       row_number() OVER (PARTITION BY provider_id ORDER BY created_at DESC, id DESC) AS position,
       coalesce(status IS DISTINCT FROM 'completed' AND due_date IS NOT NULL
                AND CAST(due_date AS TIMESTAMP) < TIMESTAMP '2026-03-01 00:00:00', false) AS overdue
FROM todo_list

-- Open and overdue todos, open quotes and last-30-day responses per service provider at 2026-06-01.
SELECT p.id AS profile_id, p.service_category AS category,
  (SELECT count(*) FROM todo_list d WHERE d.provider_id = p.id AND d.status IS DISTINCT FROM 'completed') AS open_todos,
  (SELECT count(*) FROM todo_list d WHERE d.provider_id = p.id AND d.status IS DISTINCT FROM 'completed'
     AND d.due_date IS NOT NULL AND CAST(d.due_date AS TIMESTAMP) < TIMESTAMP '2026-06-01 00:00:00') AS overdue_todos,
  (SELECT count(*) FROM task_proposals q WHERE q.provider_id = p.id AND q.status IN ('pending', 'counter_proposed')) AS open_quotes,
  (SELECT count(*) FROM task_responses r WHERE r.provider_id = p.id AND r.created_at >= TIMESTAMPTZ '2026-05-02 00:00:00+00'
     AND r.created_at < TIMESTAMPTZ '2026-06-01 00:00:00+00') AS recent_responses
FROM user_profiles p WHERE p.service_category IN ('internal', 'external')

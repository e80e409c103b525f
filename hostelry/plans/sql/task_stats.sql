-- Dashboard counters at 2026-06-15T12:00:00Z.
SELECT (SELECT count(*) FROM tasks WHERE status IS DISTINCT FROM 'completed') AS open_tasks,
       (SELECT count(*) FROM tasks WHERE priority = 'urgent') AS urgent_tasks,
       (SELECT count(*) FROM tasks WHERE status = 'completed' AND CAST(created_at AS DATE) = DATE '2026-06-15') AS completed_today,
       (SELECT count(*) FROM task_messages m JOIN tasks t ON t.id = m.task_id
        WHERE t.status IS DISTINCT FROM 'completed') AS awaiting_chat

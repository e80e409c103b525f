-- Detail row per task and todo.
WITH r AS (SELECT task_id, arg_max_null(action, (created_at, id)) AS a FROM task_responses GROUP BY task_id),
p AS (SELECT task_id, arg_max_null(status, (created_at, id)) AS s, bool_or(status = 'pending') AS pend
      FROM task_proposals GROUP BY task_id),
m AS (SELECT task_id, count(*) AS n FROM task_messages GROUP BY task_id),
mg AS (SELECT user_id, arg_min_null(coalesce(first_name, '') || ' ' || coalesce(last_name, ''), id) AS name
       FROM user_profiles GROUP BY user_id)
SELECT t.id AS task_id, td.id AS todo_id, td.status AS todo_status, ap.user_id AS assignee_user_id,
       mg.name AS manager_name, r.a AS latest_response_action, p.s AS latest_proposal_status,
       coalesce(p.pend, false) AS has_pending_proposal, coalesce(m.n, 0) AS message_count
FROM tasks t
LEFT JOIN user_profiles ap ON ap.id = t.assigned_to
LEFT JOIN mg ON mg.user_id = t.created_by
LEFT JOIN r ON r.task_id = t.id
LEFT JOIN p ON p.task_id = t.id
LEFT JOIN m ON m.task_id = t.id
LEFT JOIN todo_list td ON td.task_id = t.id

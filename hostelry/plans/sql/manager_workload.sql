-- Per manager: notifications, unread, tasks created, pending quotes, acknowledgements.
SELECT m.user_id AS manager_id,
       (SELECT count(*) FROM notifications n WHERE n.user_id = m.user_id) AS notifications,
       (SELECT count(*) FROM notifications n WHERE n.user_id = m.user_id AND n.is_read IS NOT TRUE) AS unread,
       (SELECT count(*) FROM tasks t WHERE t.created_by = m.user_id) AS tasks_created,
       (SELECT count(*) FROM task_proposals p WHERE p.manager_id = m.user_id AND p.status = 'pending') AS pending_quotes,
       (SELECT count(DISTINCT a.target_id) FROM app_actions a WHERE a.kind = 'complaint_ack' AND a.actor_id = m.user_id) AS acknowledgements
FROM user_profiles m WHERE m.role = 'manager'

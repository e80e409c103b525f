-- Read state after read actions.
SELECT n.id, CASE WHEN r.target_id IS NOT NULL THEN true ELSE n.is_read END AS is_read, r.target_id IS NOT NULL AS marked_by_action
FROM notifications n LEFT JOIN (SELECT DISTINCT target_id FROM app_actions WHERE kind = 'notification_read') r ON r.target_id = n.id

-- Unread badge among each user's ten newest notifications.
WITH top AS (
  SELECT user_id, is_read FROM notifications
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) <= 10
), c AS (SELECT user_id, count(*) FILTER (WHERE is_read IS NOT TRUE) AS unread FROM top GROUP BY user_id)
SELECT user_id, unread, CASE WHEN unread > 9 THEN '9+' WHEN unread > 0 THEN CAST(unread AS VARCHAR) END AS label FROM c

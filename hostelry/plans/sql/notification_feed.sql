-- Each user's ten newest notifications.
SELECT user_id, id, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS position
FROM notifications QUALIFY position <= 10

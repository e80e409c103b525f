-- Friends referred and converted per referring member.
WITH r AS (SELECT DISTINCT ON (action_id) actor_id, json_extract_string(payload, '$.friend_email') AS email,
                  json_extract_string(payload, '$.friend_user_id') AS friend
           FROM app_actions WHERE kind = 'referral' AND actor_id IS NOT NULL),
g AS (SELECT DISTINCT guest_id FROM guest_orders WHERE status IS DISTINCT FROM 'cancelled' AND guest_id IS NOT NULL)
SELECT actor_id AS member_id, count(DISTINCT email) AS referred, count(DISTINCT g.guest_id) AS converted,
       1000 * count(DISTINCT g.guest_id) AS reward_points
FROM r LEFT JOIN g ON g.guest_id = r.friend GROUP BY actor_id

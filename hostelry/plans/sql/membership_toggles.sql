-- Present list memberships (odd toggle counts).
WITH t AS (SELECT DISTINCT ON (action_id) actor_id, json_extract_string(payload, '$.list') AS list, target_id
           FROM app_actions WHERE kind = 'toggle')
SELECT actor_id AS owner_id, list, target_id AS item_id, count(*) AS toggles FROM t
GROUP BY ALL HAVING count(*) % 2 = 1

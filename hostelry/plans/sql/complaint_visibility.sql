-- (account, complaint) pairs readable under the complaint rules.
SELECT DISTINCT v.user_id AS viewer_id, c.id AS complaint_id
FROM complaints c JOIN user_profiles v
  ON c.user_id = v.user_id OR c.email = v.email
  OR v.user_id IN (SELECT user_id FROM user_profiles WHERE role = 'manager')
WHERE v.user_id IS NOT NULL

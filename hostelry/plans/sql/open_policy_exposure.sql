-- Rows each account may read today, and how many more it could read if every row were open.
WITH viewers AS (SELECT user_id AS viewer_id, bool_or(coalesce(role = 'manager', false)) AS manager
                 FROM user_profiles WHERE user_id IS NOT NULL GROUP BY user_id),
own AS (
  SELECT viewer_id, 'user_profiles' AS table_name, (SELECT count(*) FROM user_profiles) AS total, manager,
         (SELECT count(*) FROM user_profiles r WHERE r.user_id = viewer_id) AS n FROM viewers
  UNION ALL
  SELECT v.viewer_id, 'complaints', (SELECT count(*) FROM complaints), v.manager, coalesce(c.n, 0) FROM viewers v LEFT JOIN (
    SELECT viewer_id, count(*) AS n FROM (
      SELECT DISTINCT p.user_id AS viewer_id, c.row FROM (SELECT row_number() OVER () AS row, user_id, email FROM complaints) c
      JOIN user_profiles p ON p.user_id = c.user_id OR p.email = c.email) GROUP BY viewer_id) c USING (viewer_id)
  UNION ALL
  SELECT v.viewer_id, 'tasks', (SELECT count(*) FROM tasks), v.manager, coalesce(c.n, 0) FROM viewers v LEFT JOIN (
    SELECT viewer_id, count(*) AS n FROM (
      SELECT DISTINCT p.user_id AS viewer_id, t.row FROM (SELECT row_number() OVER () AS row, assigned_to FROM tasks) t
      JOIN user_profiles p ON p.id = t.assigned_to) GROUP BY viewer_id) c USING (viewer_id))
SELECT viewer_id, table_name, CASE WHEN manager THEN total ELSE n END AS readable,
       total - CASE WHEN manager THEN total ELSE n END AS exposed FROM own

-- Each task's sorted, de-duplicated attachment list from its complaint and its quotes.
WITH f AS (
  SELECT t.id AS task_id, unnest(c.attachments) AS f FROM tasks t JOIN complaints c ON c.id = t.complaint_id
  UNION ALL SELECT task_id, unnest(attachments) FROM task_proposals
), one AS (SELECT task_id, min(f) AS f FROM f GROUP BY task_id, f.id),
l AS (SELECT task_id, list_sort(list(f)) AS files FROM one GROUP BY task_id)
SELECT t.id AS task_id, coalesce(l.files, []) AS attachments FROM tasks t LEFT JOIN l ON l.task_id = t.id

-- Upload limits per batch: complaints 10 files of 50 MiB, quotes 5 files of 25 MiB.
WITH b AS (
  SELECT id, attachments, 10 AS maxn, 50 AS maxmb FROM complaints
  UNION ALL SELECT id, attachments, 5, 25 FROM task_proposals
), f AS (
  SELECT id AS owner_id, len(attachments) AS n, maxn, maxmb, unnest(attachments) AS f FROM b
), r AS (
  SELECT owner_id, f.id AS attachment_id,
         CASE WHEN n > maxn THEN 'too_many_files' WHEN f.size > maxmb * 1048576 THEN 'too_large' END AS reason FROM f
)
SELECT owner_id, attachment_id, reason IS NULL AS accepted, reason FROM r

-- Proposals snapshot merged with the feed's latest proposal images.
WITH s AS (
  SELECT row_id, arg_max_null(new_row, (ts, seq)) AS n
  FROM (SELECT DISTINCT ON (seq) * FROM row_changes WHERE table_name = 'task_proposals' AND op IN ('INSERT', 'UPDATE'))
  GROUP BY row_id
)
SELECT coalesce(t.id, s.row_id) AS id,
       CASE WHEN t.id IS NOT NULL AND s.row_id IS NOT NULL THEN 'both' WHEN t.id IS NOT NULL THEN 'target' ELSE 'source' END AS origin,
       CASE WHEN t.id IS NOT NULL THEN t.task_id ELSE json_extract_string(s.n, '$.task_id') END AS task_id,
       CASE WHEN s.row_id IS NOT NULL THEN json_extract_string(s.n, '$.status') ELSE t.status END AS status,
       CASE WHEN s.row_id IS NOT NULL THEN TRY_CAST(json_extract_string(s.n, '$.quoted_price') AS DECIMAL(12,2)) ELSE t.quoted_price END AS quoted_price,
       CASE WHEN s.row_id IS NOT NULL THEN json_extract_string(s.n, '$.proposed_timeline') ELSE t.proposed_timeline END AS proposed_timeline,
       CASE WHEN s.row_id IS NOT NULL THEN json_extract_string(s.n, '$.proposal_notes') ELSE t.proposal_notes END AS proposal_notes
FROM task_proposals t FULL JOIN s ON s.row_id = t.id

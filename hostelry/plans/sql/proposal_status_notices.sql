-- Provider notices for proposal status changes.
WITH e AS (
  SELECT DISTINCT ON (seq) seq, row_id, json_extract_string(old_row, '$.status') AS os,
         json_extract_string(new_row, '$.status') AS ns, json_extract_string(new_row, '$.provider_id') AS provider,
         json_extract_string(new_row, '$.task_id') AS task_id
  FROM row_changes WHERE table_name = 'task_proposals' AND op = 'UPDATE'
)
SELECT e.seq, e.row_id AS proposal_id, e.task_id, p.user_id,
       CASE e.ns WHEN 'accepted' THEN 'proposal_accepted' WHEN 'declined' THEN 'proposal_declined' ELSE 'proposal_updated' END AS type,
       'Your proposal for task has been ' || e.ns AS message
FROM e JOIN user_profiles p ON p.id = e.provider
WHERE e.os IS NOT NULL AND e.ns IS NOT NULL AND e.os <> e.ns AND e.ns IN ('accepted', 'declined', 'counter_proposed')

-- Open complaints newest first with their position.
SELECT id, created_at, row_number() OVER (ORDER BY created_at DESC, id DESC) AS position
FROM complaints WHERE status = 'open'

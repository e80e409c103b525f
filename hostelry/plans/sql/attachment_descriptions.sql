-- Kind, extension label and size label of every attached file.
WITH f AS (
  SELECT 'complaint' AS owner_type, id AS owner_id, unnest(attachments) AS f FROM complaints
  UNION ALL SELECT 'proposal', id, unnest(attachments) FROM task_proposals
  UNION ALL SELECT 'message', id, unnest(attachments) FROM task_messages
  UNION ALL SELECT 'todo', id, unnest(attachments) FROM todo_list
), e AS (
  SELECT owner_type, owner_id, f.id AS attachment_id, f.size AS size,
         CASE WHEN f.name IS NULL THEN NULL WHEN strpos(f.name, '.') = 0 THEN f.name
              ELSE split_part(f.name, '.', -1) END AS ext FROM f
)
SELECT owner_type, owner_id, attachment_id,
       CASE WHEN lower(ext) IN ('pdf', 'doc', 'docx', 'txt', 'xls', 'xlsx', 'ppt', 'pptx') THEN 'document'
            WHEN lower(ext) IN ('jpg', 'jpeg', 'png', 'gif', 'webp', 'svg', 'bmp') THEN 'image'
            WHEN lower(ext) IN ('mp4', 'avi', 'mov', 'mkv', 'webm') THEN 'video'
            WHEN lower(ext) IN ('mp3', 'wav', 'aac', 'flac', 'm4a') THEN 'audio'
            WHEN lower(ext) IN ('zip', 'rar', '7z', 'tar', 'gz') THEN 'archive' ELSE 'other' END AS kind,
       coalesce(nullif(upper(ext), ''), 'FILE') AS ext_label,
       CASE WHEN size IS NULL OR size = 0 THEN '' WHEN size < 1024 THEN CAST(size AS VARCHAR) || 'B'
            WHEN size < 1048576 THEN printf('%.1f', floor(size / 1024.0 * 10 + 0.5) / 10) || 'KB'
            ELSE printf('%.1f', floor(size / 1048576.0 * 10 + 0.5) / 10) || 'MB' END AS size_label
FROM e

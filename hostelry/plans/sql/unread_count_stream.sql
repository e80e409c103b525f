-- Per-user unread counter, floored at zero after each step in (ts, seq) order.
WITH e AS (
  SELECT DISTINCT ON (seq) seq, ts,
         coalesce(json_extract_string(new_row, '$.user_id'), json_extract_string(old_row, '$.user_id')) AS user_id,
         CASE WHEN op = 'INSERT' THEN 1
              WHEN op = 'UPDATE' AND coalesce(TRY_CAST(json_extract_string(new_row, '$.is_read') AS BOOLEAN), false)
                   AND NOT coalesce(TRY_CAST(json_extract_string(old_row, '$.is_read') AS BOOLEAN), false) THEN -1
              ELSE 0 END AS d
  FROM row_changes WHERE table_name = 'notifications'
), s AS (
  SELECT user_id, ts, seq, sum(d) OVER (PARTITION BY user_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
  FROM e WHERE user_id IS NOT NULL
)
SELECT user_id, arg_max_null(s, (ts, seq)) - least(0, min(s)) AS unread FROM s GROUP BY user_id

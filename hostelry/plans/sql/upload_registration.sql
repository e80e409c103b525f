-- Upload rounds judged one after another, each with what its form accepted before.
WITH RECURSIVE f AS (
  SELECT form_id, CASE WHEN bool_or(folder = 'negotiations') THEN 5 ELSE 10 END AS most,
         CASE WHEN bool_or(folder = 'negotiations') THEN 25 ELSE 50 END * 1048576 AS bytes FROM uploads GROUP BY form_id
), u AS (
  SELECT u.*, f.most, dense_rank() OVER (PARTITION BY u.form_id ORDER BY u.round) AS turn,
         CASE WHEN u.size > f.bytes THEN 'too_large'
              WHEN u.url IS NULL OR u.url LIKE '%undefined%' OR u.url LIKE '%null%' OR NOT regexp_matches(u.url, '^https?://[^/:?#\s]') THEN 'invalid_url' END AS fault
  FROM uploads u JOIN f USING (form_id)
), r AS (
  SELECT form_id, turn, most, count(*) AS files, count(*) FILTER (fault IS NULL) AS fit FROM u GROUP BY ALL
), held(form_id, turn, earlier) AS (
  SELECT DISTINCT form_id, CAST(1 AS BIGINT), CAST(0 AS BIGINT) FROM u
  UNION ALL
  SELECT h.form_id, h.turn + 1, h.earlier + CASE WHEN h.earlier + r.files > r.most THEN 0 ELSE r.fit END
  FROM held h JOIN r ON r.form_id = h.form_id AND r.turn = h.turn
)
SELECT u.id AS upload_id, h.earlier, NOT (h.earlier + r.files > r.most) AND u.fault IS NULL AS accepted,
       CASE WHEN h.earlier + r.files > r.most THEN 'too_many_files' ELSE u.fault END AS reason
FROM u JOIN r ON r.form_id = u.form_id AND r.turn = u.turn JOIN held h ON h.form_id = u.form_id AND h.turn = u.turn

-- Twenty rooms with the most complaints and their top type.
WITH r AS (
  SELECT regexp_replace(room_number, '^\s+|\s+$', '', 'g') AS room, complaint_type FROM complaints
), t AS (SELECT room, complaint_type, count(*) AS n FROM r WHERE room IS NOT NULL AND room <> '' GROUP BY ALL),
top AS (SELECT room, complaint_type FROM t QUALIFY row_number() OVER (PARTITION BY room ORDER BY n DESC, complaint_type ASC NULLS LAST) = 1),
tot AS (SELECT room, sum(n) AS complaints FROM t GROUP BY room)
SELECT tot.room, tot.complaints, top.complaint_type AS top_type,
       CAST(row_number() OVER (ORDER BY tot.complaints DESC, tot.room ASC) AS INTEGER) AS rank
FROM tot JOIN top ON top.room = tot.room
QUALIFY rank <= 20

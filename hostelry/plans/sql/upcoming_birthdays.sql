-- Days to each next birthday from 2026-03-14T12:00:00Z, within 30 days.
WITH b AS (
  SELECT id, birthday,
         CAST(make_date(2026, month(birthday), 1) + (day(birthday) - 1) * INTERVAL 1 DAY AS TIMESTAMP) AS this_year,
         CAST(make_date(2027, month(birthday), 1) + (day(birthday) - 1) * INTERVAL 1 DAY AS TIMESTAMP) AS next_year
  FROM user_profiles WHERE birthday IS NOT NULL
), n AS (
  SELECT id, CASE WHEN this_year > TIMESTAMP '2026-03-14 12:00:00' THEN this_year ELSE next_year END AS nb FROM b
)
SELECT id AS profile_id, CAST(ceil((epoch_us(nb) - epoch_us(TIMESTAMP '2026-03-14 12:00:00')) / 86400000000.0) AS INTEGER) AS days_until,
       ceil((epoch_us(nb) - epoch_us(TIMESTAMP '2026-03-14 12:00:00')) / 86400000000.0) <= 30 AS upcoming
FROM n

-- The daily trend as published on every day up to the default as_of,
-- from the records whose data_as_of is at or before 10:00 that day.
WITH slice AS (
    SELECT * FROM incident_reports ORDER BY incident_datetime DESC, row_id DESC LIMIT 15000
), slice_daily AS (
    SELECT CAST(incident_datetime AS DATE) AS event_date, COUNT(*) AS n FROM slice GROUP BY 1
), axis AS (
    SELECT * FROM slice_daily WHERE event_date > (SELECT MIN(event_date) FROM slice_daily)
), as_of AS (
    SELECT MAX(event_date) + 1 AS d FROM axis
), days AS (
    SELECT CAST(UNNEST(generate_series(lo, d, INTERVAL 1 DAY)) AS DATE) AS as_of
    FROM as_of, (SELECT MIN(CAST(data_as_of AS DATE)) AS lo FROM incident_reports)
), ranked AS (
    SELECT y.as_of, CAST(r.incident_datetime AS DATE) AS event_date,
           row_number() OVER (PARTITION BY y.as_of ORDER BY r.incident_datetime DESC, r.row_id DESC) AS rk
    FROM days y JOIN incident_reports r ON r.data_as_of <= CAST(y.as_of AS TIMESTAMP) + INTERVAL 10 HOUR
), sliced AS (
    SELECT as_of, event_date, COUNT(*) AS n FROM ranked WHERE rk <= 15000 GROUP BY 1, 2
), replay_axis AS (
    SELECT s.* FROM sliced s
    WHERE s.event_date > (SELECT MIN(t.event_date) FROM sliced t WHERE t.as_of = s.as_of)
), replay_rolled AS (
    SELECT as_of, event_date, n, CASE WHEN COUNT(n) OVER w = 5 THEN AVG(n) OVER w END AS rm
    FROM replay_axis
    WINDOW w AS (PARTITION BY as_of ORDER BY event_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
)
SELECT as_of, event_date, CAST(n AS BIGINT) AS n,
       CAST(COALESCE(rm, FIRST_VALUE(rm IGNORE NULLS) OVER (
           PARTITION BY as_of ORDER BY event_date ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)) AS DOUBLE) AS moving_avg
FROM replay_rolled
UNION ALL
SELECT as_of, CAST(m + CAST(i AS INTEGER) AS DATE), CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE)
FROM (SELECT as_of, MAX(event_date) AS m FROM replay_axis GROUP BY 1), range(1, 3) AS r(i)

-- Daily totals of the recent slice, earliest date dropped, five-row mean
-- back-filled over the first four rows, then two empty horizon dates.
WITH slice AS (
    SELECT * FROM incident_reports ORDER BY incident_datetime DESC, row_id DESC LIMIT 15000
), daily AS (
    SELECT CAST(incident_datetime AS DATE) AS event_date, COUNT(*) AS n FROM slice GROUP BY 1
), axis AS (
    SELECT * FROM daily WHERE event_date > (SELECT MIN(event_date) FROM daily)
), rolled AS (
    SELECT event_date, n,
           CASE WHEN COUNT(n) OVER w = 5 THEN AVG(n) OVER w END AS rm
    FROM axis
    WINDOW w AS (ORDER BY event_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
)
SELECT event_date, CAST(n AS BIGINT) AS n,
       CAST(COALESCE(rm, FIRST_VALUE(rm IGNORE NULLS) OVER (
           ORDER BY event_date ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)) AS DOUBLE) AS moving_avg
FROM rolled
UNION ALL
SELECT CAST(m + CAST(i AS INTEGER) AS DATE), CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE)
FROM (SELECT MAX(event_date) AS m FROM axis), range(1, 3) AS t(i)
WHERE m IS NOT NULL

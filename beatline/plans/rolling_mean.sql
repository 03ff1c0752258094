-- Five-row trailing mean of daily totals over the whole table, raw and back-filled.
WITH daily AS (
    SELECT CAST(incident_datetime AS DATE) AS event_date, COUNT(*) AS n FROM incident_reports GROUP BY 1
), rolled AS (
    SELECT event_date, n, CASE WHEN COUNT(n) OVER w = 5 THEN AVG(n) OVER w END AS rm
    FROM daily WINDOW w AS (ORDER BY event_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
)
SELECT event_date, CAST(n AS BIGINT) AS n, CAST(rm AS DOUBLE) AS rolling_mean,
       CAST(COALESCE(rm, FIRST_VALUE(rm IGNORE NULLS) OVER (
           ORDER BY event_date ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)) AS DOUBLE) AS moving_avg
FROM rolled

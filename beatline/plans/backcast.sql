-- Seasonal city-wide prediction for every trend date, horizon included.
WITH complete AS (
    SELECT police_district, CAST(incident_datetime AS DATE) AS event_date FROM incident_reports
    WHERE incident_category IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(latitude)
      AND police_district IS NOT NULL
), daily AS (
    SELECT police_district, event_date, COUNT(*) AS n FROM complete GROUP BY 1, 2
), bounds AS (
    SELECT police_district, MIN(event_date) AS lo, MAX(event_date) AS hi FROM daily GROUP BY 1
), filled AS (
    SELECT b.police_district, CAST(g.d AS DATE) AS event_date, COALESCE(x.n, 0) AS n
    FROM bounds b, LATERAL (SELECT UNNEST(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS d) g
    LEFT JOIN daily x ON x.police_district = b.police_district AND x.event_date = CAST(g.d AS DATE)
), training AS (
    SELECT police_district, event_date, month(event_date) AS month, day(event_date) AS day,
           CAST(n AS DOUBLE) AS label
    FROM filled WHERE event_date <= (SELECT MAX(event_date) FROM filled) - 10
), slice AS (
    SELECT * FROM incident_reports ORDER BY incident_datetime DESC, row_id DESC LIMIT 15000
), slice_daily AS (
    SELECT CAST(incident_datetime AS DATE) AS event_date, COUNT(*) AS n FROM slice GROUP BY 1
), axis AS (
    SELECT * FROM slice_daily WHERE event_date > (SELECT MIN(event_date) FROM slice_daily)
), as_of AS (
    SELECT MAX(event_date) + 1 AS d FROM axis
), cells AS (
    SELECT police_district, month, day, AVG(label) AS mean_n FROM training GROUP BY 1, 2, 3
), by_month AS (
    SELECT police_district, month, AVG(label) AS month_mean FROM training GROUP BY 1, 2
), overall AS (
    SELECT police_district, AVG(label) AS district_mean FROM training GROUP BY 1
), trend_dates AS (
    SELECT event_date FROM axis
    UNION ALL SELECT CAST(d - 1 + CAST(i AS INTEGER) AS DATE) FROM as_of, range(1, 3) AS r(i) WHERE d IS NOT NULL
), grid AS (
    SELECT t.police_district, x.event_date
    FROM (SELECT DISTINCT police_district FROM training) t, trend_dates x
)
SELECT g.event_date,
       CAST(SUM(CAST(trunc(COALESCE(c.mean_n, m.month_mean, o.district_mean)) AS BIGINT)) AS BIGINT) AS forecast
FROM grid g
LEFT JOIN cells c ON c.police_district = g.police_district
     AND c.month = month(g.event_date) AND c.day = day(g.event_date)
LEFT JOIN by_month m ON m.police_district = g.police_district AND m.month = month(g.event_date)
LEFT JOIN overall o ON o.police_district = g.police_district
GROUP BY 1

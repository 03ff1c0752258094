-- Mean training count per (district, month, day of month) cell.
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
)
SELECT police_district, CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day,
       AVG(label) AS mean_n, CAST(COUNT(*) AS BIGINT) AS rows
FROM training GROUP BY 1, 2, 3

-- Every trained district on the twelve dates from as_of - 10 to as_of + 1.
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
)
SELECT t.police_district, CAST(a.d + CAST(i AS INTEGER) AS DATE) AS event_date,
       CAST(month(a.d + CAST(i AS INTEGER)) AS INTEGER) AS month,
       CAST(day(a.d + CAST(i AS INTEGER)) AS INTEGER) AS day
FROM (SELECT DISTINCT police_district FROM training) t, as_of a, range(-10, 2) AS r(i)

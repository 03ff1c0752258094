-- Zero-filled daily counts per district over each district's own date range.
WITH daily AS (
    SELECT police_district, CAST(incident_datetime AS DATE) AS event_date, COUNT(*) AS n
    FROM incident_reports WHERE police_district IS NOT NULL GROUP BY 1, 2
), bounds AS (
    SELECT police_district, MIN(event_date) AS lo, MAX(event_date) AS hi FROM daily GROUP BY 1
)
SELECT b.police_district, CAST(g.d AS DATE) AS event_date, CAST(COALESCE(x.n, 0) AS BIGINT) AS n
FROM bounds b, LATERAL (SELECT UNNEST(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS d) g
LEFT JOIN daily x ON x.police_district = b.police_district AND x.event_date = CAST(g.d AS DATE)

-- Each district's second-to-last zero-filled week over the whole table.
WITH weekly AS (
    SELECT police_district,
           CAST(CAST(incident_datetime AS DATE) + CAST((7 - isodow(incident_datetime)) % 7 AS INTEGER) AS DATE) AS week_end,
           COUNT(*) AS n
    FROM incident_reports WHERE police_district IS NOT NULL GROUP BY 1, 2
), bounds AS (
    SELECT police_district, MIN(week_end) AS lo, MAX(week_end) AS hi FROM weekly GROUP BY 1
), filled AS (
    SELECT b.police_district, CAST(g.w AS DATE) AS week_end, COALESCE(x.n, 0) AS n
    FROM bounds b, LATERAL (SELECT UNNEST(generate_series(b.lo, b.hi, INTERVAL 7 DAY)) AS w) g
    LEFT JOIN weekly x ON x.police_district = b.police_district AND x.week_end = CAST(g.w AS DATE)
)
SELECT police_district, week_end, CAST(n AS BIGINT) AS n FROM (
    SELECT *, row_number() OVER (PARTITION BY police_district ORDER BY week_end DESC) AS r FROM filled
) WHERE r = 2

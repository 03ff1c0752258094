-- Zero-filled weekly counts per mapped district with each week's maximum over all districts.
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
), scaled AS (
    SELECT *, MAX(n) OVER (PARTITION BY week_end) AS max_n FROM filled
)
SELECT upper(f.police_district) AS region_id, f.week_end, CAST(f.n AS BIGINT) AS n,
       CAST(f.max_n AS BIGINT) AS max_n, s.geometry
FROM scaled f JOIN district_shapes s ON s.properties.DISTRICT = upper(f.police_district)

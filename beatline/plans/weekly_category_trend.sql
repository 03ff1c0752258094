-- Weekly counts per category and mapped district; every category has all of a district's weeks.
WITH weekly AS (
    SELECT upper(police_district) AS region_id, incident_category,
           CAST(CAST(incident_datetime AS DATE) + CAST((7 - isodow(incident_datetime)) % 7 AS INTEGER) AS DATE) AS week_end
    FROM incident_reports
    WHERE upper(police_district) IN (SELECT properties.DISTRICT FROM district_shapes WHERE properties.DISTRICT IS NOT NULL)
), bounds AS (
    SELECT region_id, MIN(week_end) AS lo, MAX(week_end) AS hi FROM weekly GROUP BY 1
), weeks AS (
    SELECT region_id, CAST(UNNEST(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week_end FROM bounds
), categories AS (
    SELECT DISTINCT incident_category FROM incident_reports WHERE incident_category IS NOT NULL
)
SELECT c.incident_category, w.region_id, w.week_end, COUNT(x.region_id) AS n
FROM weeks w CROSS JOIN categories c
LEFT JOIN weekly x ON x.region_id = w.region_id AND x.week_end = w.week_end AND x.incident_category = c.incident_category
GROUP BY 1, 2, 3

-- Every day up to the default as_of: the seasonal forecast built only from
-- complete records visible at 10:00 that day, next to the final daily totals.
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
), complete_visible AS (
    SELECT police_district, CAST(incident_datetime AS DATE) AS event_date,
           CASE WHEN data_as_of > CAST(CAST(data_as_of AS DATE) AS TIMESTAMP) + INTERVAL 10 HOUR
                THEN CAST(CAST(data_as_of AS DATE) + 1 AS DATE) ELSE CAST(data_as_of AS DATE) END AS vis
    FROM incident_reports
    WHERE incident_category IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(latitude)
      AND police_district IS NOT NULL
), vis_counts AS (
    SELECT y.as_of, c.police_district, c.event_date, COUNT(*) AS n
    FROM days y JOIN complete_visible c ON c.vis <= y.as_of GROUP BY 1, 2, 3
), vis_bounds AS (
    SELECT as_of, police_district, MIN(event_date) AS lo, MAX(event_date) AS hi FROM vis_counts GROUP BY 1, 2
), vis_filled AS (
    SELECT b.as_of, b.police_district, CAST(g.d AS DATE) AS event_date, COALESCE(x.n, 0) AS n
    FROM vis_bounds b, LATERAL (SELECT UNNEST(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS d) g
    LEFT JOIN vis_counts x ON x.as_of = b.as_of AND x.police_district = b.police_district
         AND x.event_date = CAST(g.d AS DATE)
), replay_training AS (
    SELECT f.as_of, f.police_district, f.event_date, month(f.event_date) AS month, day(f.event_date) AS day,
           CAST(f.n AS DOUBLE) AS label
    FROM vis_filled f JOIN (SELECT as_of, MAX(event_date) AS m FROM vis_filled GROUP BY 1) mm ON mm.as_of = f.as_of
    WHERE f.event_date <= mm.m - 10
), r_cells AS (
    SELECT as_of, police_district, month, day, AVG(label) AS mean_n FROM replay_training GROUP BY 1, 2, 3, 4
), r_month AS (
    SELECT as_of, police_district, month, AVG(label) AS month_mean FROM replay_training GROUP BY 1, 2, 3
), r_overall AS (
    SELECT as_of, police_district, AVG(label) AS district_mean FROM replay_training GROUP BY 1, 2
), r_grid AS (
    SELECT t.as_of, t.police_district, CAST(t.as_of + CAST(i AS INTEGER) AS DATE) AS event_date
    FROM (SELECT DISTINCT as_of, police_district FROM replay_training) t, range(-10, 2) AS r(i)
), r_totals AS (
    SELECT g.as_of, g.event_date,
           CAST(SUM(CAST(trunc(COALESCE(c.mean_n, m.month_mean, o.district_mean)) AS BIGINT)) AS BIGINT) AS forecast
    FROM r_grid g
    LEFT JOIN r_cells c ON c.as_of = g.as_of AND c.police_district = g.police_district
         AND c.month = month(g.event_date) AND c.day = day(g.event_date)
    LEFT JOIN r_month m ON m.as_of = g.as_of AND m.police_district = g.police_district AND m.month = month(g.event_date)
    LEFT JOIN r_overall o ON o.as_of = g.as_of AND o.police_district = g.police_district
    GROUP BY 1, 2
), actual AS (
    SELECT CAST(incident_datetime AS DATE) AS event_date, COUNT(*) AS n FROM incident_reports GROUP BY 1
)
SELECT t.as_of, t.event_date, t.forecast, CAST(a.n AS BIGINT) AS actual,
       CAST(abs(t.forecast - a.n) AS BIGINT) AS abs_error
FROM r_totals t LEFT JOIN actual a ON a.event_date = t.event_date

-- Row counts of the eight datasets one dashboard refresh publishes.
WITH slice AS (
    SELECT * FROM incident_reports ORDER BY incident_datetime DESC, row_id DESC LIMIT 15000
), slice_daily AS (
    SELECT CAST(incident_datetime AS DATE) AS event_date, COUNT(*) AS n FROM slice GROUP BY 1
), axis AS (
    SELECT * FROM slice_daily WHERE event_date > (SELECT MIN(event_date) FROM slice_daily)
), as_of AS (
    SELECT MAX(event_date) + 1 AS d FROM axis
), rolled AS (
    SELECT event_date, n, CASE WHEN COUNT(n) OVER w = 5 THEN AVG(n) OVER w END AS rm
    FROM axis WINDOW w AS (ORDER BY event_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
), trend AS (
    SELECT event_date, CAST(n AS BIGINT) AS n,
           CAST(COALESCE(rm, FIRST_VALUE(rm IGNORE NULLS) OVER (
               ORDER BY event_date ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)) AS DOUBLE) AS moving_avg
    FROM rolled
    UNION ALL
    SELECT CAST(d - 1 + CAST(i AS INTEGER) AS DATE), CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE)
    FROM as_of, range(1, 3) AS r(i) WHERE d IS NOT NULL
), dated AS (
    SELECT CAST(incident_datetime AS DATE) AS event_date, police_district FROM slice
), group_districts AS (
    SELECT DISTINCT police_district FROM dated
    WHERE police_district IS NOT NULL AND police_district <> 'Out of SF'
), groups AS (
    SELECT g.police_district, a.event_date, CAST(COUNT(x.event_date) AS BIGINT) AS n
    FROM group_districts g CROSS JOIN axis a
    LEFT JOIN dated x ON x.police_district = g.police_district AND x.event_date = a.event_date
    GROUP BY 1, 2
), complete AS (
    SELECT police_district, CAST(incident_datetime AS DATE) AS event_date FROM incident_reports
    WHERE incident_category IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(latitude)
      AND police_district IS NOT NULL
), filled_daily AS (
    SELECT police_district, event_date, COUNT(*) AS n FROM complete GROUP BY 1, 2
), filled_bounds AS (
    SELECT police_district, MIN(event_date) AS lo, MAX(event_date) AS hi FROM filled_daily GROUP BY 1
), filled AS (
    SELECT 'current' AS feed, b.police_district, CAST(g.d AS DATE) AS event_date, CAST(COALESCE(x.n, 0) AS BIGINT) AS n
    FROM filled_bounds b, LATERAL (SELECT UNNEST(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS d) g
    LEFT JOIN filled_daily x ON x.police_district = b.police_district AND x.event_date = CAST(g.d AS DATE)
), training AS (
    SELECT police_district, event_date, month(event_date) AS month, day(event_date) AS day,
           CAST(n AS DOUBLE) AS label
    FROM filled WHERE event_date <= (SELECT MAX(event_date) FROM filled) - 10
), cells AS (
    SELECT police_district, month, day, AVG(label) AS mean_n FROM training GROUP BY 1, 2, 3
), by_month AS (
    SELECT police_district, month, AVG(label) AS month_mean FROM training GROUP BY 1, 2
), overall AS (
    SELECT police_district, AVG(label) AS district_mean FROM training GROUP BY 1
), grid AS (
    SELECT t.police_district, CAST(a.d + CAST(i AS INTEGER) AS DATE) AS event_date
    FROM (SELECT DISTINCT police_district FROM training) t, as_of a, range(-10, 2) AS r(i)
), predictions AS (
    SELECT g.police_district, g.event_date,
           CAST(trunc(COALESCE(c.mean_n, m.month_mean, o.district_mean)) AS BIGINT) AS prediction
    FROM grid g
    LEFT JOIN cells c ON c.police_district = g.police_district
         AND c.month = month(g.event_date) AND c.day = day(g.event_date)
    LEFT JOIN by_month m ON m.police_district = g.police_district AND m.month = month(g.event_date)
    LEFT JOIN overall o ON o.police_district = g.police_district
), totals AS (
    SELECT event_date, CAST(SUM(prediction) AS BIGINT) AS forecast FROM predictions GROUP BY 1
), aligned AS (
    SELECT COALESCE(x.event_date, f.event_date) AS event_date, CAST(x.n AS BIGINT) AS n,
           CAST(CASE WHEN COALESCE(x.event_date, f.event_date) = (SELECT d - 11 FROM as_of) AND x.n IS NOT NULL
                     THEN x.n ELSE f.forecast END AS BIGINT) AS forecast
    FROM axis x FULL OUTER JOIN totals f ON f.event_date = x.event_date
), series_rows AS (
    SELECT 'total' AS series, event_date, CAST(n AS DOUBLE) AS value FROM trend
    UNION ALL SELECT 'moving_avg', event_date, moving_avg FROM trend
    UNION ALL SELECT police_district, event_date, CAST(n AS DOUBLE) FROM groups
    UNION ALL SELECT 'forecast', event_date, CAST(forecast AS DOUBLE) FROM aligned
), series_arrays AS (
    SELECT series, list(event_date ORDER BY event_date) AS event_dates, list(value ORDER BY event_date) AS "values"
    FROM series_rows GROUP BY 1
), weekly AS (
    SELECT police_district,
           CAST(CAST(incident_datetime AS DATE) + CAST((7 - isodow(incident_datetime)) % 7 AS INTEGER) AS DATE) AS week_end,
           COUNT(*) AS n
    FROM slice WHERE police_district IS NOT NULL GROUP BY 1, 2
), wbounds AS (
    SELECT police_district, MIN(week_end) AS lo, MAX(week_end) AS hi FROM weekly GROUP BY 1
), wfilled AS (
    SELECT b.police_district, CAST(g.w AS DATE) AS week_end, COALESCE(x.n, 0) AS n
    FROM wbounds b, LATERAL (SELECT UNNEST(generate_series(b.lo, b.hi, INTERVAL 7 DAY)) AS w) g
    LEFT JOIN weekly x ON x.police_district = b.police_district AND x.week_end = CAST(g.w AS DATE)
), kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY police_district ORDER BY week_end DESC) AS r FROM wfilled
    ) WHERE r = 2
), regions AS (
    SELECT upper(k.police_district) AS region_id FROM kept k
    JOIN district_shapes s ON s.properties.DISTRICT = upper(k.police_district)
), cats AS (
    SELECT incident_category FROM slice WHERE incident_category IS NOT NULL GROUP BY 1
)
SELECT 'daily_trend' AS dataset, CAST(COUNT(*) AS BIGINT) AS rows FROM trend
UNION ALL SELECT 'group_trends', COUNT(*) FROM groups
UNION ALL SELECT 'weekly_region_counts', COUNT(*) FROM regions
UNION ALL SELECT 'top_categories', LEAST(COUNT(*), 10) FROM cats
UNION ALL SELECT 'latest_records', LEAST(COUNT(*), 5) FROM slice
UNION ALL SELECT 'top_groups', LEAST(COUNT(*), 3) FROM group_districts
UNION ALL SELECT 'forecast_vs_actual', COUNT(*) FROM aligned
UNION ALL SELECT 'series_arrays', COUNT(*) FROM series_arrays

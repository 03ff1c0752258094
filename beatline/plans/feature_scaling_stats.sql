-- Per feature position: mean and population standard deviation (1 when 0) over train rows.
WITH complete AS (
    SELECT police_district, CAST(incident_datetime AS DATE) AS event_date FROM incident_reports
    WHERE incident_category IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(latitude)
      AND police_district IS NOT NULL
), legacy_conformed AS (
    SELECT pdid, incidntnum,
           upper(left(category, 1)) || lower(substr(category, 2)) AS incident_category,
           descript, dayofweek AS incident_day_of_week,
           CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN TRY_CAST(date AS TIMESTAMP) END AS incident_datetime,
           time AS incident_time,
           upper(left(pddistrict, 1)) || lower(substr(pddistrict, 2)) AS police_district,
           resolution, address, x AS latitude, y AS longitude, 'legacy' AS feed
    FROM legacy_reports
), legacy_rows AS (
    SELECT * FROM legacy_conformed WHERE incident_datetime IS NOT NULL
), legacy_complete AS (
    SELECT police_district, CAST(incident_datetime AS DATE) AS event_date FROM legacy_rows
    WHERE incident_category IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(latitude)
      AND police_district IS NOT NULL
), cur_daily AS (
    SELECT police_district, event_date, COUNT(*) AS n FROM complete GROUP BY 1, 2
), cur_bounds AS (
    SELECT police_district, MIN(event_date) AS lo, MAX(event_date) AS hi FROM cur_daily GROUP BY 1
), cur AS (
    SELECT 'current' AS feed, b.police_district, CAST(g.d AS DATE) AS event_date, CAST(COALESCE(x.n, 0) AS BIGINT) AS n
    FROM cur_bounds b, LATERAL (SELECT UNNEST(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS d) g
    LEFT JOIN cur_daily x ON x.police_district = b.police_district AND x.event_date = CAST(g.d AS DATE)
), leg_daily AS (
    SELECT police_district, event_date, COUNT(*) AS n FROM legacy_complete GROUP BY 1, 2
), leg_bounds AS (
    SELECT police_district, MIN(event_date) AS lo, MAX(event_date) AS hi FROM leg_daily GROUP BY 1
), leg AS (
    SELECT 'legacy' AS feed, b.police_district, CAST(g.d AS DATE) AS event_date, CAST(COALESCE(x.n, 0) AS BIGINT) AS n
    FROM leg_bounds b, LATERAL (SELECT UNNEST(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS d) g
    LEFT JOIN leg_daily x ON x.police_district = b.police_district AND x.event_date = CAST(g.d AS DATE)
), stacked AS (
    SELECT * FROM cur UNION ALL SELECT * FROM leg
), study AS (
    SELECT * FROM stacked WHERE event_date <= (SELECT MAX(event_date) FROM stacked) - 10
), vocab AS (
    SELECT list(DISTINCT police_district ORDER BY police_district) AS names FROM stacked
), study_rows AS (
    SELECT s.feed, s.police_district, s.event_date,
           list_concat(list_transform(v.names, lambda x: CASE WHEN x = s.police_district THEN 1.0 ELSE 0.0 END),
                       [CAST(year(s.event_date) AS DOUBLE), CAST(month(s.event_date) AS DOUBLE),
                        CAST(day(s.event_date) AS DOUBLE)]) AS features,
           CAST(s.n AS DOUBLE) AS label
    FROM study s, vocab v
), split_rows AS (
    SELECT *, CASE WHEN h % 100 < 30 THEN 'test' ELSE 'train' END AS split,
           CASE WHEN h % 100 >= 30 THEN CAST((h // 100) % 5 AS INTEGER) END AS fold
    FROM (
        SELECT *, CAST(('0x' || substr(md5('42:' || feed || ':' || police_district || ':' || strftime(event_date, '%Y-%m-%d')), 1, 8)) AS BIGINT) AS h
        FROM study_rows
    )
), names AS (
    SELECT list_concat(names, ['year', 'month', 'day']) AS all_names FROM vocab
), cells AS (
    SELECT i, AVG(t.features[i + 1]) AS mean, STDDEV_POP(t.features[i + 1]) AS sd
    FROM split_rows t, LATERAL (SELECT UNNEST(range(0, len(t.features))) AS i) u
    WHERE t.split = 'train' GROUP BY 1
)
SELECT CAST(i AS INTEGER) AS feature_index, n.all_names[i + 1] AS feature, mean,
       CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END AS scale
FROM cells, names n

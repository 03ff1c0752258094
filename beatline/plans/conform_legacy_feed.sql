-- Legacy rows under current names and casing; rows whose date text does not parse are left out.
WITH legacy_conformed AS (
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
)
SELECT * FROM legacy_rows

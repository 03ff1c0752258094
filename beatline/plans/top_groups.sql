-- The three districts (other than Out of SF) with the most slice records on the observed dates.
WITH slice AS (
    SELECT * FROM incident_reports ORDER BY incident_datetime DESC, row_id DESC LIMIT 15000
), dated AS (
    SELECT CAST(incident_datetime AS DATE) AS event_date, police_district FROM slice
), totals AS (
    SELECT police_district, COUNT(*) AS n FROM dated
    WHERE event_date > (SELECT MIN(event_date) FROM dated)
      AND police_district IS NOT NULL AND police_district <> 'Out of SF'
    GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, police_district) AS BIGINT) AS rank,
       police_district, CAST(n AS BIGINT) AS n
FROM totals ORDER BY n DESC, police_district LIMIT 3

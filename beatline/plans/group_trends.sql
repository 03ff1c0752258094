-- Zero-filled per-district counts of the recent slice on the trend's observed dates.
WITH slice AS (
    SELECT * FROM incident_reports ORDER BY incident_datetime DESC, row_id DESC LIMIT 15000
), dated AS (
    SELECT CAST(incident_datetime AS DATE) AS event_date, police_district FROM slice
), axis AS (
    SELECT DISTINCT event_date FROM dated WHERE event_date > (SELECT MIN(event_date) FROM dated)
), districts AS (
    SELECT DISTINCT police_district FROM dated
    WHERE police_district IS NOT NULL AND police_district <> 'Out of SF'
)
SELECT d.police_district, a.event_date,
       CAST(COUNT(x.event_date) AS BIGINT) AS n
FROM districts d CROSS JOIN axis a
LEFT JOIN dated x ON x.police_district = d.police_district AND x.event_date = a.event_date
GROUP BY 1, 2

-- Rows per (date, district) pair that occurs, NULL districts left out.
SELECT CAST(incident_datetime AS DATE) AS event_date, police_district, CAST(COUNT(*) AS BIGINT) AS n
FROM incident_reports WHERE police_district IS NOT NULL GROUP BY 1, 2

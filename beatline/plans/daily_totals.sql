-- Rows per calendar date of incident_datetime over the whole table.
SELECT CAST(incident_datetime AS DATE) AS event_date, CAST(COUNT(*) AS BIGINT) AS n
FROM incident_reports GROUP BY 1

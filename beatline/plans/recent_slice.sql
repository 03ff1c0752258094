-- The newest 15000 records by incident time, then row id, ranked 1..15000.
SELECT CAST(row_number() OVER (ORDER BY incident_datetime DESC, row_id DESC) AS BIGINT) AS rank, *
FROM (
    SELECT * FROM incident_reports ORDER BY incident_datetime DESC, row_id DESC LIMIT 15000
)

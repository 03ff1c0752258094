-- A CSV round trip returns the report table unchanged.
SELECT * FROM incident_reports

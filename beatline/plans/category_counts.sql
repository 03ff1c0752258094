-- Rows per non-NULL category over the whole table.
SELECT incident_category, CAST(COUNT(*) AS BIGINT) AS n
FROM incident_reports WHERE incident_category IS NOT NULL GROUP BY 1

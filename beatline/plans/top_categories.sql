-- The ten most frequent categories of the recent slice, ties by name.
WITH slice AS (
    SELECT * FROM incident_reports ORDER BY incident_datetime DESC, row_id DESC LIMIT 15000
), counts AS (
    SELECT incident_category, COUNT(*) AS n FROM slice
    WHERE incident_category IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, incident_category COLLATE "binary") AS BIGINT) AS rank,
       incident_category, CAST(n AS BIGINT) AS n
FROM counts
ORDER BY n DESC, incident_category
LIMIT 10

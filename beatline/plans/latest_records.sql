-- The five newest records of the recent slice with the dashboard table's columns.
WITH ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY incident_datetime DESC, row_id DESC) AS BIGINT) AS rank, *
    FROM (SELECT * FROM incident_reports ORDER BY incident_datetime DESC, row_id DESC LIMIT 15000)
)
SELECT rank, incident_datetime AS "Incident Date", police_district AS "District",
       incident_category AS "Incident Category", incident_subcategory AS "Subcategory",
       incident_description AS "Description", resolution AS "Resolution", intersection AS "Intersection"
FROM ranked WHERE rank <= 5

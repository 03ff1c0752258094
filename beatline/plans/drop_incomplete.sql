-- Records with a category, a real (non-NaN) latitude and a district.
SELECT row_id, incident_datetime, incident_day_of_week, police_district, incident_category
FROM incident_reports
WHERE incident_category IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(latitude)
  AND police_district IS NOT NULL

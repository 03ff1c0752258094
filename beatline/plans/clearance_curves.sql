WITH history AS (
@record_history@
), known AS (
    SELECT * FROM history WHERE incident_id IS NOT NULL AND valid_from IS NOT NULL AND report_datetime IS NOT NULL
), incidents AS (
    SELECT min(report_datetime)::DATE AS started,
           min(valid_from) FILTER (resolution <> 'Open or Active')::DATE AS ended,
           first(incident_category ORDER BY valid_from, row_id) AS incident_category
    FROM known GROUP BY incident_id
), durations AS (
    SELECT incident_category, ended IS NOT NULL AS is_cleared,
           greatest(coalesce(ended, (SELECT max(valid_from)::DATE FROM known)) - started, 0)::INT AS day
    FROM incidents WHERE incident_category IS NOT NULL
), days AS (
    SELECT incident_category, day, count(*) FILTER (is_cleared) AS cleared,
           (SELECT count(*) FROM durations o WHERE o.incident_category = d.incident_category AND o.day >= d.day) AS at_risk
    FROM durations d GROUP BY incident_category, day
)
SELECT incident_category, day, at_risk, cleared,
       (SELECT product(1 - e.cleared / e.at_risk) FROM days e
        WHERE e.incident_category = d.incident_category AND e.day <= d.day) AS open_share
FROM days d WHERE cleared > 0

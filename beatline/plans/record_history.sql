-- Every version of each row_id: a state opens one if a value differs from the
-- state before. Of several states at one data_as_of the preferred one counts.
WITH parsed AS (
    SELECT fetch_id, line_no, body,
           COALESCE(json_valid(body), false) AND COALESCE(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS is_object
    FROM feed_pages
), objects AS (
    SELECT fetch_id, line_no, body,
           json_extract_string(body, '$.row_id') AS row_id_text,
           json_extract_string(body, '$.incident_datetime') AS dt_text
    FROM (SELECT * FROM parsed WHERE is_object)
), judged AS (
    SELECT fetch_id, line_no, body,
           CASE WHEN row_id_text IS NULL OR NOT regexp_full_match(row_id_text, '[+-]?\d+')
                     OR TRY_CAST(row_id_text AS BIGINT) IS NULL THEN 'no_row_id'
                WHEN dt_text IS NULL OR NOT regexp_full_match(dt_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                     OR TRY_CAST(dt_text AS TIMESTAMP) IS NULL THEN 'bad_datetime'
           END AS reason
    FROM objects
    UNION ALL
    SELECT fetch_id, line_no, body, 'not_json' FROM parsed WHERE NOT is_object
), records AS (
    SELECT fetch_id, line_no,
           CASE WHEN regexp_full_match(json_extract_string(body, '$.row_id'), '[+-]?\d+')
                THEN TRY_CAST(json_extract_string(body, '$.row_id') AS BIGINT) END AS row_id,
           CASE WHEN regexp_full_match(json_extract_string(body, '$.incident_id'), '[+-]?\d+')
                THEN TRY_CAST(json_extract_string(body, '$.incident_id') AS BIGINT) END AS incident_id,
           json_extract_string(body, '$.incident_number') AS incident_number,
           CASE WHEN regexp_full_match(json_extract_string(body, '$.incident_datetime'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN TRY_CAST(json_extract_string(body, '$.incident_datetime') AS TIMESTAMP) END AS incident_datetime,
           CAST(CASE WHEN regexp_full_match(json_extract_string(body, '$.incident_datetime'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN TRY_CAST(json_extract_string(body, '$.incident_datetime') AS TIMESTAMP) END AS DATE) AS incident_date,
           json_extract_string(body, '$.incident_time') AS incident_time,
           json_extract_string(body, '$.incident_day_of_week') AS incident_day_of_week,
           CASE WHEN regexp_full_match(json_extract_string(body, '$.report_datetime'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN TRY_CAST(json_extract_string(body, '$.report_datetime') AS TIMESTAMP) END AS report_datetime,
           CASE WHEN regexp_full_match(json_extract_string(body, '$.data_as_of'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN TRY_CAST(json_extract_string(body, '$.data_as_of') AS TIMESTAMP) END AS data_as_of,
           json_extract_string(body, '$.report_type') AS report_type,
           CASE WHEN json_type(body, '$.filed_online') = 'BOOLEAN' THEN TRY_CAST(json_extract_string(body, '$.filed_online') AS BOOLEAN) END AS filed_online,
           json_extract_string(body, '$.incident_category') AS incident_category,
           json_extract_string(body, '$.incident_subcategory') AS incident_subcategory,
           json_extract_string(body, '$.incident_description') AS incident_description,
           json_extract_string(body, '$.resolution') AS resolution,
           json_extract_string(body, '$.intersection') AS intersection,
           CASE WHEN regexp_full_match(json_extract_string(body, '$.cnn'), '[+-]?\d+')
                THEN TRY_CAST(json_extract_string(body, '$.cnn') AS BIGINT) END AS cnn,
           json_extract_string(body, '$.police_district') AS police_district,
           TRY_CAST(json_extract_string(body, '$.latitude') AS DOUBLE) AS latitude,
           TRY_CAST(json_extract_string(body, '$.longitude') AS DOUBLE) AS longitude
    FROM judged WHERE reason IS NULL
), stacked AS (
    SELECT row_id, incident_id, incident_number, incident_datetime, incident_date, incident_time, incident_day_of_week, report_datetime, data_as_of, report_type, filed_online, incident_category, incident_subcategory, incident_description, resolution, intersection, cnn, police_district, latitude, longitude, 0 AS src, CAST(NULL AS BIGINT) AS fetch_id, CAST(NULL AS BIGINT) AS line_no FROM incident_reports
    UNION ALL
    SELECT row_id, incident_id, incident_number, incident_datetime, incident_date, incident_time, incident_day_of_week, report_datetime, data_as_of, report_type, filed_online, incident_category, incident_subcategory, incident_description, resolution, intersection, cnn, police_district, latitude, longitude, 1, fetch_id, line_no FROM records
), single AS (
    SELECT *, row_number() OVER (
        PARTITION BY row_id, data_as_of ORDER BY src DESC, fetch_id DESC NULLS LAST, line_no DESC NULLS LAST
    ) AS rk
    FROM stacked
), compared AS (
    SELECT *, row_number() OVER w AS place, list_filter([
        CASE WHEN incident_id IS DISTINCT FROM lag(incident_id) OVER w THEN 'incident_id' END,
        CASE WHEN incident_number IS DISTINCT FROM lag(incident_number) OVER w THEN 'incident_number' END,
        CASE WHEN incident_datetime IS DISTINCT FROM lag(incident_datetime) OVER w THEN 'incident_datetime' END,
        CASE WHEN incident_date IS DISTINCT FROM lag(incident_date) OVER w THEN 'incident_date' END,
        CASE WHEN incident_time IS DISTINCT FROM lag(incident_time) OVER w THEN 'incident_time' END,
        CASE WHEN incident_day_of_week IS DISTINCT FROM lag(incident_day_of_week) OVER w THEN 'incident_day_of_week' END,
        CASE WHEN report_datetime IS DISTINCT FROM lag(report_datetime) OVER w THEN 'report_datetime' END,
        CASE WHEN report_type IS DISTINCT FROM lag(report_type) OVER w THEN 'report_type' END,
        CASE WHEN filed_online IS DISTINCT FROM lag(filed_online) OVER w THEN 'filed_online' END,
        CASE WHEN incident_category IS DISTINCT FROM lag(incident_category) OVER w THEN 'incident_category' END,
        CASE WHEN incident_subcategory IS DISTINCT FROM lag(incident_subcategory) OVER w THEN 'incident_subcategory' END,
        CASE WHEN incident_description IS DISTINCT FROM lag(incident_description) OVER w THEN 'incident_description' END,
        CASE WHEN resolution IS DISTINCT FROM lag(resolution) OVER w THEN 'resolution' END,
        CASE WHEN intersection IS DISTINCT FROM lag(intersection) OVER w THEN 'intersection' END,
        CASE WHEN cnn IS DISTINCT FROM lag(cnn) OVER w THEN 'cnn' END,
        CASE WHEN police_district IS DISTINCT FROM lag(police_district) OVER w THEN 'police_district' END,
        CASE WHEN latitude IS DISTINCT FROM lag(latitude) OVER w THEN 'latitude' END,
        CASE WHEN longitude IS DISTINCT FROM lag(longitude) OVER w THEN 'longitude' END
    ], lambda x: x IS NOT NULL) AS changed
    FROM single WHERE rk = 1
    WINDOW w AS (PARTITION BY row_id ORDER BY data_as_of NULLS FIRST)
), versions AS (
    SELECT * FROM compared WHERE place = 1 OR len(changed) > 0
)
SELECT row_id, row_number() OVER w AS version, data_as_of AS valid_from, lead(data_as_of) OVER w AS valid_to,
       CASE WHEN place = 1 THEN [] ELSE changed END AS changed,
       incident_id, incident_number, incident_datetime, incident_date, incident_time, incident_day_of_week, report_datetime, report_type, filed_online, incident_category, incident_subcategory, incident_description, resolution, intersection, cnn, police_district, latitude, longitude
FROM versions
WINDOW w AS (PARTITION BY row_id ORDER BY data_as_of NULLS FIRST)

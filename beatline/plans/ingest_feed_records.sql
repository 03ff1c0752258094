-- Typed incident records of every valid fetched body.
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
)
SELECT * FROM records

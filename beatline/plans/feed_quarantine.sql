-- Fetched rows that cannot be ingested, with the first failing check.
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
)
SELECT fetch_id, line_no, reason, body FROM judged WHERE reason IS NOT NULL

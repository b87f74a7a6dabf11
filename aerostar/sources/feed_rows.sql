-- One row per record of each successful airline envelope.
WITH ok AS (
    SELECT response_id, body FROM api_responses
    WHERE feed = 'airlines' AND http_status = 200
      AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.rows') = 'ARRAY' ELSE FALSE END
),
e AS (SELECT response_id, body, unnest(range(CAST(json_array_length(body, '$.rows') AS BIGINT))) AS pos FROM ok)
SELECT response_id, CAST(pos AS INTEGER) AS pos,
       json_extract_string(body, '$.rows[' || pos || '].Name') AS "Name",
       json_extract_string(body, '$.rows[' || pos || '].Code') AS "Code",
       json_extract_string(body, '$.rows[' || pos || '].ICAO') AS "ICAO",
       json_extract_string(body, '$.rows[' || pos || '].Country') AS "Country"
FROM e

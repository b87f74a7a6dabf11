-- Per airport and column, the value last seen in the landed feed or the stored responses.
WITH ok AS (
    SELECT feed, requested_at, body FROM api_responses
    WHERE http_status = 200 AND feed IN ('airports', 'airport_directory') AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE FALSE END
),
feed AS (
    SELECT requested_at, unnest(json_extract(body, '$.rows[*]')) AS r FROM ok WHERE feed = 'airports' AND json_type(body, '$.rows') = 'ARRAY'
),
directory AS (
    SELECT requested_at, unnest(json_extract(body, '$.airports[*]')) AS r FROM ok WHERE feed = 'airport_directory' AND json_type(body, '$.airports') = 'ARRAY'
),
seen AS (
    SELECT iata AS code, fetched_at AS t, name, icao, country, lat, lon, alt, NULL AS utc_offset FROM airports
    UNION ALL
    SELECT r->>'$.iata', requested_at, r->>'$.name', r->>'$.icao', r->>'$.country', r->>'$.lat', r->>'$.lon', r->>'$.alt', r->>'$.timezone.offset' FROM feed
    UNION ALL
    SELECT r->>'$.code_iata', requested_at, r->>'$.name', r->>'$.airport_code', r->>'$.country_name',
           r->>'$.location.latitude', r->>'$.location.longitude', r->>'$.location.elevation', NULL FROM directory
),
long AS (
    UNPIVOT (SELECT code, t, name, icao, country, lat, lon, alt, CAST(utc_offset AS VARCHAR) AS utc_offset FROM seen WHERE code IS NOT NULL AND code NOT IN ('', 'None'))
    ON name, icao, country, lat, lon, alt, utc_offset INTO NAME field VALUE v
),
last AS (
    SELECT code, field, v, row_number() OVER (
        PARTITION BY code, field ORDER BY t DESC, CASE WHEN field IN ('name', 'icao', 'country') THEN NULL ELSE TRY_CAST(v AS DOUBLE) END DESC, v DESC
    ) AS rn
    FROM long WHERE v NOT IN ('', 'None') AND (field IN ('name', 'icao', 'country') OR TRY_CAST(v AS DOUBLE) IS NOT NULL)
)
SELECT c.code,
       max(v) FILTER (field = 'name'), max(v) FILTER (field = 'icao'), max(v) FILTER (field = 'country'),
       CAST(max(v) FILTER (field = 'lat') AS DOUBLE), CAST(max(v) FILTER (field = 'lon') AS DOUBLE), CAST(max(v) FILTER (field = 'alt') AS DOUBLE),
       CAST(max(v) FILTER (field = 'utc_offset') AS INTEGER)
FROM (SELECT DISTINCT code FROM seen WHERE code IS NOT NULL AND code NOT IN ('', 'None')) c LEFT JOIN last l ON l.code = c.code AND l.rn = 1
GROUP BY c.code

-- The landed feeds as all-string rows, labelled by table.
SELECT 'airports' AS table_name, name, iata, icao, CAST(NULL AS VARCHAR) AS code, lat, lon, country, alt,
       CAST((fetched_at AT TIME ZONE 'UTC') AS VARCHAR) AS fetched_at
FROM airports
UNION ALL
SELECT 'airlines', name, NULL, icao, code, NULL, NULL, country, NULL, CAST((fetched_at AT TIME ZONE 'UTC') AS VARCHAR)
FROM airlines

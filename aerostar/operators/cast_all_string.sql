-- Airport rows with every column as text; fetched_at as UTC text.
SELECT name, iata, icao, lat, lon, country, alt, CAST((fetched_at AT TIME ZONE 'UTC') AS VARCHAR) AS fetched_at
FROM airports

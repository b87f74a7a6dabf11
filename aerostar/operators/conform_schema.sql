-- Airport rows converted to their typed target.
SELECT name, iata, icao, CAST(lat AS DOUBLE) AS lat, CAST(lon AS DOUBLE) AS lon, country, CAST(alt AS INTEGER) AS alt, fetched_at
FROM airports

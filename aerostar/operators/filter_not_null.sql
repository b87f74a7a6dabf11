-- Airport rows with a non-NULL IATA code.
SELECT * FROM airports WHERE iata IS NOT NULL

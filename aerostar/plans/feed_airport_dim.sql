-- Distinct feed airport pairs with a non-NULL IATA code.
SELECT DISTINCT iata AS airport_code, name AS airport_name FROM airports WHERE iata IS NOT NULL

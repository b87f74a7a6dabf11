-- Airline rows per exact country value.
SELECT country, count(*) AS count FROM airlines GROUP BY country

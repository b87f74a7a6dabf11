-- Airports per country, largest first, ties by country with NULL last.
SELECT country, count(*) AS count FROM airports GROUP BY country ORDER BY count DESC, country ASC NULLS LAST

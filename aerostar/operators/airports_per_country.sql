-- Airport rows per exact country value.
SELECT country, count(*) AS count FROM airports GROUP BY country

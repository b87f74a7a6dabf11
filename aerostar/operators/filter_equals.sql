-- Airport rows of the most frequent non-NULL country (ties: smallest country).
WITH top AS (
    SELECT country FROM airports WHERE country IS NOT NULL
    GROUP BY country ORDER BY count(*) DESC, country ASC LIMIT 1
)
SELECT a.* FROM airports a JOIN top t ON a.country = t.country

-- Both counts for every country of either feed and their ratio.
WITH al AS (SELECT country, count(*) AS airlines_count FROM airlines GROUP BY country), ap AS (SELECT country, count(*) AS airports_count FROM airports GROUP BY country)
SELECT coalesce(al.country, ap.country) AS country, airlines_count, airports_count,
       CAST(airlines_count AS DOUBLE) / airports_count AS ratio
FROM al FULL OUTER JOIN ap ON al.country IS NOT DISTINCT FROM ap.country

-- Countries in both feeds with both row counts.
WITH al AS (SELECT country, count(*) AS airlines_count FROM airlines GROUP BY country), ap AS (SELECT country, count(*) AS airports_count FROM airports GROUP BY country)
SELECT al.country, airlines_count, airports_count FROM al JOIN ap ON al.country = ap.country

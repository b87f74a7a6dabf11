-- Airlines per airport per country in both feeds, 32-bit counts.
WITH al AS (SELECT country, count(*) AS airlines_count FROM airlines GROUP BY country), ap AS (SELECT country, count(*) AS airports_count FROM airports GROUP BY country)
SELECT al.country, CAST(airlines_count AS INTEGER) AS airlines_count, CAST(airports_count AS INTEGER) AS airports_count,
       CAST(airlines_count AS DOUBLE) / airports_count AS avg_airlines_per_airport
FROM al JOIN ap ON al.country = ap.country

-- The three country marts as one labelled frame.
WITH al AS (SELECT country, count(*) AS airlines_count FROM airlines GROUP BY country), ap AS (SELECT country, count(*) AS airports_count FROM airports GROUP BY country)
SELECT 'airports_per_country' AS mart, country, CAST(airports_count AS INTEGER) AS count,
       CAST(NULL AS INTEGER) AS airlines_count, CAST(NULL AS INTEGER) AS airports_count, CAST(NULL AS DOUBLE) AS avg_airlines_per_airport
FROM ap
UNION ALL
SELECT 'airlines_per_country', country, CAST(airlines_count AS INTEGER), NULL, NULL, NULL FROM al
UNION ALL
SELECT 'avg_airlines_per_airport', al.country, NULL, CAST(airlines_count AS INTEGER), CAST(airports_count AS INTEGER),
       CAST(airlines_count AS DOUBLE) / airports_count
FROM al JOIN ap ON al.country = ap.country

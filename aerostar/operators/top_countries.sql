-- The ten largest rows of each country mart.
WITH al AS (SELECT country, count(*) AS airlines_count FROM airlines GROUP BY country), ap AS (SELECT country, count(*) AS airports_count FROM airports GROUP BY country),
marts AS (
    SELECT 'airports_per_country' AS mart, country, CAST(airports_count AS DOUBLE) AS metric FROM ap
    UNION ALL SELECT 'airlines_per_country', country, CAST(airlines_count AS DOUBLE) FROM al
    UNION ALL SELECT 'avg_airlines_per_airport', al.country, CAST(airlines_count AS DOUBLE) / airports_count
    FROM al JOIN ap ON al.country = ap.country
),
ranked AS (
    SELECT mart, CAST(row_number() OVER (PARTITION BY mart ORDER BY metric DESC, country ASC NULLS LAST) AS INTEGER) AS position, country, metric
    FROM marts
)
SELECT mart, position, country, metric FROM ranked WHERE position <= 10

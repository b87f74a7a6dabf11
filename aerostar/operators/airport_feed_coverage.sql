-- Warehouse airports matched against the airport feed's IATA codes.
WITH feed AS (SELECT iata AS airport_code, count(*) AS feed_rows FROM airports WHERE iata IS NOT NULL GROUP BY iata)
SELECT coalesce(d.airport_code, f.airport_code) AS airport_code, d.airport_name, coalesce(f.feed_rows, 0) AS feed_rows,
       CASE WHEN d.airport_code IS NOT NULL AND f.airport_code IS NOT NULL THEN 'both'
            WHEN d.airport_code IS NOT NULL THEN 'warehouse_only' ELSE 'feed_only' END AS status
FROM airport_dim d FULL OUTER JOIN feed f ON d.airport_code = f.airport_code

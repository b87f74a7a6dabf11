-- Arrivals and delay minutes by year, year and carrier, and year, carrier and airport.
WITH f AS (
    SELECT CAST(time_id // 100 AS INTEGER) AS year, carrier_code, airport_code,
           CAST(arr_flights AS DOUBLE) AS arr_flights, CAST(arr_delay AS DOUBLE) AS arr_delay
    FROM ot_delay_fact WHERE time_id IS NOT NULL AND carrier_code IS NOT NULL AND airport_code IS NOT NULL
)
SELECT 3 AS level, year, carrier_code, airport_code, sum(arr_flights) AS arr_flights, sum(arr_delay) AS arr_delay FROM f GROUP BY year, carrier_code, airport_code
UNION ALL
SELECT 2, year, carrier_code, NULL, sum(arr_flights), sum(arr_delay) FROM f GROUP BY year, carrier_code
UNION ALL
SELECT 1, year, NULL, NULL, sum(arr_flights), sum(arr_delay) FROM f GROUP BY year

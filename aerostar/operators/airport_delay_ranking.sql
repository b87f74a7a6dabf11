-- Airports ranked per year by delay minutes per arriving flight.
WITH a AS (
    SELECT CAST(time_id // 100 AS INTEGER) AS year, airport_code,
           sum(CAST(arr_flights AS DOUBLE)) AS flights, sum(CAST(arr_delay AS DOUBLE)) AS minutes
    FROM ot_delay_fact WHERE airport_code IS NOT NULL AND time_id IS NOT NULL
    GROUP BY CAST(time_id // 100 AS INTEGER), airport_code
),
k AS (SELECT *, minutes / flights AS minutes_per_flight FROM a WHERE flights > 0 AND minutes IS NOT NULL)
SELECT year, k.airport_code, d.airport_name, flights, minutes_per_flight,
       CAST(rank() OVER (PARTITION BY year ORDER BY minutes_per_flight DESC) AS INTEGER) AS rank
FROM k LEFT JOIN airport_dim d ON k.airport_code = d.airport_code

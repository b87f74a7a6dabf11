-- Mean chance of a late arrival per directed route and carrier.
WITH record AS (
    SELECT carrier_code, airport_code, time_id // 100 AS year,
           sum(CAST(arr_del15 AS DOUBLE)) / nullif(sum(CAST(arr_flights AS DOUBLE)), 0) AS chance
    FROM ot_delay_fact WHERE arr_del15 IS NOT NULL AND arr_flights IS NOT NULL GROUP BY ALL
),
flown AS (
    SELECT origin, destination, year,
           CASE WHEN regexp_matches(flight_number, '^[A-Za-z][0-9][A-Za-z]') THEN left(flight_number, 3) ELSE left(flight_number, 2) END AS carrier_code
    FROM flights
    WHERE flight_number IS NOT NULL AND year IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL AND dep_time IS NOT NULL
)
SELECT f.origin, f.destination, f.carrier_code, count(*) AS flights, count(r.chance) AS rated_flights, avg(r.chance) AS late_risk
FROM flown f LEFT JOIN record r ON r.carrier_code = f.carrier_code AND r.airport_code = f.destination AND r.year = f.year
GROUP BY ALL

-- Per airport and month, arrivals in the flight records against arrivals reported in the warehouse facts.
WITH d AS (
    SELECT destination AS airport_code, CAST(year * 100 + month AS INTEGER) AS time_id, count(*) AS flight_arrivals
    FROM flights WHERE destination IS NOT NULL AND dep_time IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12
    GROUP BY destination, CAST(year * 100 + month AS INTEGER)
),
a AS (
    SELECT airport_code, time_id, sum(CAST(arr_flights AS DOUBLE)) AS reported_arrivals
    FROM ot_delay_fact WHERE airport_code IS NOT NULL AND time_id IS NOT NULL
    GROUP BY airport_code, time_id
)
SELECT coalesce(d.airport_code, a.airport_code) AS airport_code, coalesce(d.time_id, a.time_id) AS time_id,
       d.flight_arrivals, a.reported_arrivals
FROM d FULL OUTER JOIN a ON d.airport_code = a.airport_code AND d.time_id = a.time_id

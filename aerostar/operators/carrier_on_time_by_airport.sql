-- Per carrier, airport and year, the on-time rate against the carrier's network-wide rate.
WITH a AS (
    SELECT carrier_code, airport_code, CAST(time_id // 100 AS INTEGER) AS year,
           sum(CAST(arr_flights AS DOUBLE)) AS arr_flights, sum(CAST(arr_del15 AS DOUBLE)) AS arr_del15
    FROM ot_delay_fact
    WHERE carrier_code IS NOT NULL AND airport_code IS NOT NULL AND time_id IS NOT NULL
    GROUP BY carrier_code, airport_code, CAST(time_id // 100 AS INTEGER)
),
n AS (SELECT carrier_code, year, sum(arr_flights) AS net_flights, sum(arr_del15) AS net_del15 FROM a GROUP BY carrier_code, year),
r AS (
    SELECT a.carrier_code, a.airport_code, a.year, a.arr_flights, a.arr_del15,
           1 - CASE WHEN a.arr_flights <> 0 THEN a.arr_del15 / a.arr_flights END AS on_time_rate,
           1 - CASE WHEN n.net_flights <> 0 THEN n.net_del15 / n.net_flights END AS network_on_time_rate
    FROM a JOIN n ON a.carrier_code = n.carrier_code AND a.year = n.year
)
SELECT *, on_time_rate - network_on_time_rate AS difference FROM r

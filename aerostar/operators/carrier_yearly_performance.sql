-- Per carrier and year: arrivals and on-time, cancellation and diversion rates.
WITH a AS (
    SELECT carrier_code, CAST(time_id // 100 AS INTEGER) AS year,
           sum(CAST(arr_flights AS DOUBLE)) AS arr_flights, sum(CAST(arr_del15 AS DOUBLE)) AS arr_del15,
           sum(CAST(arr_cancelled AS DOUBLE)) AS arr_cancelled, sum(CAST(arr_diverted AS DOUBLE)) AS arr_diverted
    FROM ot_delay_fact WHERE carrier_code IS NOT NULL AND time_id IS NOT NULL
    GROUP BY carrier_code, CAST(time_id // 100 AS INTEGER)
)
SELECT a.carrier_code, year, d.carrier_name, arr_flights, arr_del15, arr_cancelled, arr_diverted,
       1 - CASE WHEN arr_flights <> 0 THEN arr_del15 / arr_flights END AS on_time_rate,
       CASE WHEN arr_flights <> 0 THEN arr_cancelled / arr_flights END AS cancel_rate,
       CASE WHEN arr_flights <> 0 THEN arr_diverted / arr_flights END AS divert_rate
FROM a LEFT JOIN carrier_dim d ON a.carrier_code = d.carrier_code

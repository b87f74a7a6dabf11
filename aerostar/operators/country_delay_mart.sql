-- Delay figures per airport country and year.
WITH place AS (
    SELECT iata, country FROM (
        SELECT iata, country, row_number() OVER (PARTITION BY iata ORDER BY fetched_at DESC, country DESC) AS rn
        FROM airports WHERE iata IS NOT NULL AND country IS NOT NULL AND country <> ''
    ) WHERE rn = 1
)
SELECT country, CAST(time_id // 100 AS INTEGER) AS year, count(DISTINCT airport_code) AS airports,
       sum(CAST(arr_flights AS DOUBLE)), sum(CAST(arr_del15 AS DOUBLE)), sum(CAST(arr_cancelled AS DOUBLE)), sum(CAST(arr_delay AS DOUBLE)),
       sum(CAST(arr_del15 AS DOUBLE)) / nullif(sum(CAST(arr_flights AS DOUBLE)), 0),
       sum(CAST(arr_delay AS DOUBLE)) / nullif(sum(CAST(arr_flights AS DOUBLE)), 0)
FROM ot_delay_fact f LEFT JOIN place p ON p.iata = f.airport_code
GROUP BY ALL

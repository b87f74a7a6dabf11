-- Per carrier and year, the share of delay minutes of each cause.
WITH a AS (
    SELECT carrier_code, CAST(time_id // 100 AS INTEGER) AS year, sum(CAST(carrier_delay AS DOUBLE)) AS carrier_delay, sum(CAST(weather_delay AS DOUBLE)) AS weather_delay, sum(CAST(nas_delay AS DOUBLE)) AS nas_delay, sum(CAST(security_delay AS DOUBLE)) AS security_delay, sum(CAST(late_aircraft_delay AS DOUBLE)) AS late_aircraft_delay
    FROM ot_delay_fact WHERE carrier_code IS NOT NULL AND time_id IS NOT NULL
    GROUP BY carrier_code, CAST(time_id // 100 AS INTEGER)
),
t AS (SELECT *, coalesce(carrier_delay, 0) + coalesce(weather_delay, 0) + coalesce(nas_delay, 0) + coalesce(security_delay, 0) + coalesce(late_aircraft_delay, 0) AS total FROM a)
SELECT carrier_code, year, total AS total_minutes, CASE WHEN total <> 0 THEN coalesce(carrier_delay, 0) / total END AS carrier_share, CASE WHEN total <> 0 THEN coalesce(weather_delay, 0) / total END AS weather_share, CASE WHEN total <> 0 THEN coalesce(nas_delay, 0) / total END AS nas_share, CASE WHEN total <> 0 THEN coalesce(security_delay, 0) / total END AS security_share, CASE WHEN total <> 0 THEN coalesce(late_aircraft_delay, 0) / total END AS late_aircraft_share FROM t

-- Per carrier and year, late arrivals by cause and each cause's share.
WITH a AS (
    SELECT carrier_code, CAST(time_id // 100 AS INTEGER) AS year,
           sum(CAST(carrier_ct AS DOUBLE)) AS carrier_ct, sum(CAST(weather_ct AS DOUBLE)) AS weather_ct,
           sum(CAST(nas_ct AS DOUBLE)) AS nas_ct, sum(CAST(security_ct AS DOUBLE)) AS security_ct,
           sum(CAST(late_aircraft_ct AS DOUBLE)) AS late_aircraft_ct
    FROM ot_delay_fact WHERE carrier_code IS NOT NULL AND time_id IS NOT NULL
    GROUP BY carrier_code, CAST(time_id // 100 AS INTEGER)
),
t AS (
    SELECT *, coalesce(carrier_ct, 0) + coalesce(weather_ct, 0) + coalesce(nas_ct, 0) + coalesce(security_ct, 0)
              + coalesce(late_aircraft_ct, 0) AS late_arrivals
    FROM a
)
SELECT carrier_code, year, late_arrivals,
       CASE WHEN late_arrivals <> 0 THEN coalesce(carrier_ct, 0) / late_arrivals END AS carrier_share,
       CASE WHEN late_arrivals <> 0 THEN coalesce(weather_ct, 0) / late_arrivals END AS weather_share,
       CASE WHEN late_arrivals <> 0 THEN coalesce(nas_ct, 0) / late_arrivals END AS nas_share,
       CASE WHEN late_arrivals <> 0 THEN coalesce(security_ct, 0) / late_arrivals END AS security_share,
       CASE WHEN late_arrivals <> 0 THEN coalesce(late_aircraft_ct, 0) / late_arrivals END AS late_aircraft_share
FROM t

-- Where the warehouse facts are not exactly the latest delivered figures.
WITH lake AS (
    SELECT *, year * 100 + month AS time_id, row_number() OVER (PARTITION BY year, month, carrier, airport ORDER BY loaded_at DESC, arr_flights DESC, arr_del15 DESC, carrier_ct DESC, weather_ct DESC, nas_ct DESC, security_ct DESC, late_aircraft_ct DESC, arr_cancelled DESC, arr_diverted DESC, arr_delay DESC, carrier_delay DESC, weather_delay DESC, nas_delay DESC, security_delay DESC, late_aircraft_delay DESC) AS rn
    FROM delay_causes
    WHERE year IS NOT NULL AND month IS NOT NULL AND carrier IS NOT NULL AND carrier_name IS NOT NULL AND airport IS NOT NULL AND airport_name IS NOT NULL AND arr_flights IS NOT NULL AND arr_del15 IS NOT NULL AND carrier_ct IS NOT NULL AND weather_ct IS NOT NULL AND nas_ct IS NOT NULL AND security_ct IS NOT NULL AND late_aircraft_ct IS NOT NULL AND arr_cancelled IS NOT NULL AND arr_diverted IS NOT NULL AND arr_delay IS NOT NULL AND carrier_delay IS NOT NULL AND weather_delay IS NOT NULL AND nas_delay IS NOT NULL AND security_delay IS NOT NULL AND late_aircraft_delay IS NOT NULL AND NOT isnan(arr_flights) AND NOT isnan(arr_del15) AND NOT isnan(carrier_ct) AND NOT isnan(weather_ct) AND NOT isnan(nas_ct) AND NOT isnan(security_ct) AND NOT isnan(late_aircraft_ct) AND NOT isnan(arr_cancelled) AND NOT isnan(arr_diverted) AND NOT isnan(arr_delay) AND NOT isnan(carrier_delay) AND NOT isnan(weather_delay) AND NOT isnan(nas_delay) AND NOT isnan(security_delay) AND NOT isnan(late_aircraft_delay) AND year BETWEEN 1000 AND 9999 AND month BETWEEN 1 AND 12
),
latest AS (SELECT * FROM lake WHERE rn = 1),
compared AS (
    SELECT f.time_id, f.carrier_code, f.airport_code, l.carrier IS NOT NULL AS delivered, 1 AS fact,
           CASE WHEN coalesce(f.arr_flights = CAST(l.arr_flights AS FLOAT) AND NOT isnan(f.arr_flights), FALSE) AND coalesce(f.arr_del15 = CAST(l.arr_del15 AS FLOAT) AND NOT isnan(f.arr_del15), FALSE) AND coalesce(f.carrier_ct = CAST(l.carrier_ct AS FLOAT) AND NOT isnan(f.carrier_ct), FALSE) AND coalesce(f.weather_ct = CAST(l.weather_ct AS FLOAT) AND NOT isnan(f.weather_ct), FALSE) AND coalesce(f.nas_ct = CAST(l.nas_ct AS FLOAT) AND NOT isnan(f.nas_ct), FALSE) AND coalesce(f.security_ct = CAST(l.security_ct AS FLOAT) AND NOT isnan(f.security_ct), FALSE) AND coalesce(f.late_aircraft_ct = CAST(l.late_aircraft_ct AS FLOAT) AND NOT isnan(f.late_aircraft_ct), FALSE) AND coalesce(f.arr_cancelled = CAST(l.arr_cancelled AS FLOAT) AND NOT isnan(f.arr_cancelled), FALSE) AND coalesce(f.arr_diverted = CAST(l.arr_diverted AS FLOAT) AND NOT isnan(f.arr_diverted), FALSE) AND coalesce(f.arr_delay = CAST(l.arr_delay AS FLOAT) AND NOT isnan(f.arr_delay), FALSE) AND coalesce(f.carrier_delay = CAST(l.carrier_delay AS FLOAT) AND NOT isnan(f.carrier_delay), FALSE) AND coalesce(f.weather_delay = CAST(l.weather_delay AS FLOAT) AND NOT isnan(f.weather_delay), FALSE) AND coalesce(f.nas_delay = CAST(l.nas_delay AS FLOAT) AND NOT isnan(f.nas_delay), FALSE) AND coalesce(f.security_delay = CAST(l.security_delay AS FLOAT) AND NOT isnan(f.security_delay), FALSE) AND coalesce(f.late_aircraft_delay = CAST(l.late_aircraft_delay AS FLOAT) AND NOT isnan(f.late_aircraft_delay), FALSE) THEN 0 ELSE 1 END AS differs
    FROM ot_delay_fact f LEFT JOIN latest l ON l.time_id = f.time_id AND l.carrier = f.carrier_code AND l.airport = f.airport_code
    UNION ALL
    SELECT time_id, carrier, airport, TRUE, 0, 0 FROM latest l
    WHERE NOT EXISTS (SELECT 1 FROM ot_delay_fact f WHERE l.time_id = f.time_id AND l.carrier = f.carrier_code AND l.airport = f.airport_code)
),
grains AS (SELECT time_id, carrier_code, airport_code, bool_or(delivered) AS delivered, sum(fact) AS facts, sum(differs) AS differing FROM compared GROUP BY ALL)
SELECT CAST(time_id AS INTEGER), carrier_code, airport_code,
       CASE WHEN facts = 0 THEN 'missing' WHEN NOT delivered THEN 'unsupported' WHEN differing > 0 THEN 'outdated' ELSE 'repeated' END,
       CAST(facts AS BIGINT), CASE WHEN delivered THEN CAST(differing AS BIGINT) END
FROM grains WHERE NOT (delivered AND facts = 1 AND differing = 0)

-- The fact table after merging the delay batch: kept ids where facts existed, NULL ids for new grains.
WITH clean AS (
    SELECT year, month, carrier, carrier_name, airport, airport_name, arr_flights, arr_del15, carrier_ct, weather_ct, nas_ct, security_ct, late_aircraft_ct, arr_cancelled, arr_diverted, arr_delay, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay, loaded_at, source_file
    FROM delay_causes
    WHERE year IS NOT NULL AND month IS NOT NULL AND carrier IS NOT NULL AND carrier_name IS NOT NULL AND airport IS NOT NULL AND airport_name IS NOT NULL AND arr_flights IS NOT NULL AND arr_del15 IS NOT NULL AND carrier_ct IS NOT NULL AND weather_ct IS NOT NULL AND nas_ct IS NOT NULL AND security_ct IS NOT NULL AND late_aircraft_ct IS NOT NULL AND arr_cancelled IS NOT NULL AND arr_diverted IS NOT NULL AND arr_delay IS NOT NULL AND carrier_delay IS NOT NULL AND weather_delay IS NOT NULL AND nas_delay IS NOT NULL AND security_delay IS NOT NULL AND late_aircraft_delay IS NOT NULL AND NOT isnan(arr_flights) AND NOT isnan(arr_del15) AND NOT isnan(carrier_ct) AND NOT isnan(weather_ct) AND NOT isnan(nas_ct) AND NOT isnan(security_ct) AND NOT isnan(late_aircraft_ct) AND NOT isnan(arr_cancelled) AND NOT isnan(arr_diverted) AND NOT isnan(arr_delay) AND NOT isnan(carrier_delay) AND NOT isnan(weather_delay) AND NOT isnan(nas_delay) AND NOT isnan(security_delay) AND NOT isnan(late_aircraft_delay) AND year BETWEEN 1000 AND 9999 AND month BETWEEN 1 AND 12
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY CAST(year * 100 + month AS INTEGER), carrier, airport ORDER BY loaded_at DESC, arr_flights DESC NULLS LAST, arr_del15 DESC NULLS LAST, carrier_ct DESC NULLS LAST, weather_ct DESC NULLS LAST, nas_ct DESC NULLS LAST, security_ct DESC NULLS LAST, late_aircraft_ct DESC NULLS LAST, arr_cancelled DESC NULLS LAST, arr_diverted DESC NULLS LAST, arr_delay DESC NULLS LAST, carrier_delay DESC NULLS LAST, weather_delay DESC NULLS LAST, nas_delay DESC NULLS LAST, security_delay DESC NULLS LAST, late_aircraft_delay DESC NULLS LAST
    ) AS rn
    FROM clean
),
b AS (
    SELECT CAST(year * 100 + month AS INTEGER) AS time_id, carrier AS carrier_code, airport AS airport_code, CAST(arr_flights AS FLOAT) AS arr_flights, CAST(arr_del15 AS FLOAT) AS arr_del15, CAST(carrier_ct AS FLOAT) AS carrier_ct, CAST(weather_ct AS FLOAT) AS weather_ct, CAST(nas_ct AS FLOAT) AS nas_ct, CAST(security_ct AS FLOAT) AS security_ct, CAST(late_aircraft_ct AS FLOAT) AS late_aircraft_ct, CAST(arr_cancelled AS FLOAT) AS arr_cancelled, CAST(arr_diverted AS FLOAT) AS arr_diverted, CAST(arr_delay AS FLOAT) AS arr_delay, CAST(carrier_delay AS FLOAT) AS carrier_delay, CAST(weather_delay AS FLOAT) AS weather_delay, CAST(nas_delay AS FLOAT) AS nas_delay, CAST(security_delay AS FLOAT) AS security_delay, CAST(late_aircraft_delay AS FLOAT) AS late_aircraft_delay
    FROM ranked WHERE rn = 1
)
SELECT t.id, t.time_id, t.carrier_code, t.airport_code, CASE WHEN b.time_id IS NOT NULL THEN b.arr_flights ELSE t.arr_flights END AS arr_flights, CASE WHEN b.time_id IS NOT NULL THEN b.arr_del15 ELSE t.arr_del15 END AS arr_del15, CASE WHEN b.time_id IS NOT NULL THEN b.carrier_ct ELSE t.carrier_ct END AS carrier_ct, CASE WHEN b.time_id IS NOT NULL THEN b.weather_ct ELSE t.weather_ct END AS weather_ct, CASE WHEN b.time_id IS NOT NULL THEN b.nas_ct ELSE t.nas_ct END AS nas_ct, CASE WHEN b.time_id IS NOT NULL THEN b.security_ct ELSE t.security_ct END AS security_ct, CASE WHEN b.time_id IS NOT NULL THEN b.late_aircraft_ct ELSE t.late_aircraft_ct END AS late_aircraft_ct, CASE WHEN b.time_id IS NOT NULL THEN b.arr_cancelled ELSE t.arr_cancelled END AS arr_cancelled, CASE WHEN b.time_id IS NOT NULL THEN b.arr_diverted ELSE t.arr_diverted END AS arr_diverted, CASE WHEN b.time_id IS NOT NULL THEN b.arr_delay ELSE t.arr_delay END AS arr_delay, CASE WHEN b.time_id IS NOT NULL THEN b.carrier_delay ELSE t.carrier_delay END AS carrier_delay, CASE WHEN b.time_id IS NOT NULL THEN b.weather_delay ELSE t.weather_delay END AS weather_delay, CASE WHEN b.time_id IS NOT NULL THEN b.nas_delay ELSE t.nas_delay END AS nas_delay, CASE WHEN b.time_id IS NOT NULL THEN b.security_delay ELSE t.security_delay END AS security_delay, CASE WHEN b.time_id IS NOT NULL THEN b.late_aircraft_delay ELSE t.late_aircraft_delay END AS late_aircraft_delay
FROM ot_delay_fact t LEFT JOIN b ON t.time_id = b.time_id AND t.carrier_code = b.carrier_code AND t.airport_code = b.airport_code
UNION ALL
SELECT CAST(NULL AS BIGINT), b.time_id, b.carrier_code, b.airport_code, b.arr_flights, b.arr_del15, b.carrier_ct, b.weather_ct, b.nas_ct, b.security_ct, b.late_aircraft_ct, b.arr_cancelled, b.arr_diverted, b.arr_delay, b.carrier_delay, b.weather_delay, b.nas_delay, b.security_delay, b.late_aircraft_delay
FROM b WHERE NOT EXISTS (SELECT 1 FROM ot_delay_fact t WHERE t.time_id = b.time_id AND t.carrier_code = b.carrier_code AND t.airport_code = b.airport_code)

-- Names held by two or more codes in the merged dimensions.
WITH clean AS (
    SELECT year, month, carrier, carrier_name, airport, airport_name, arr_flights, arr_del15, carrier_ct, weather_ct, nas_ct, security_ct, late_aircraft_ct, arr_cancelled, arr_diverted, arr_delay, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay, loaded_at, source_file
    FROM delay_causes
    WHERE year IS NOT NULL AND month IS NOT NULL AND carrier IS NOT NULL AND carrier_name IS NOT NULL AND airport IS NOT NULL AND airport_name IS NOT NULL AND arr_flights IS NOT NULL AND arr_del15 IS NOT NULL AND carrier_ct IS NOT NULL AND weather_ct IS NOT NULL AND nas_ct IS NOT NULL AND security_ct IS NOT NULL AND late_aircraft_ct IS NOT NULL AND arr_cancelled IS NOT NULL AND arr_diverted IS NOT NULL AND arr_delay IS NOT NULL AND carrier_delay IS NOT NULL AND weather_delay IS NOT NULL AND nas_delay IS NOT NULL AND security_delay IS NOT NULL AND late_aircraft_delay IS NOT NULL AND NOT isnan(arr_flights) AND NOT isnan(arr_del15) AND NOT isnan(carrier_ct) AND NOT isnan(weather_ct) AND NOT isnan(nas_ct) AND NOT isnan(security_ct) AND NOT isnan(late_aircraft_ct) AND NOT isnan(arr_cancelled) AND NOT isnan(arr_diverted) AND NOT isnan(arr_delay) AND NOT isnan(carrier_delay) AND NOT isnan(weather_delay) AND NOT isnan(nas_delay) AND NOT isnan(security_delay) AND NOT isnan(late_aircraft_delay)
),
bc AS (
    SELECT carrier AS carrier_code, carrier_name FROM (
        SELECT carrier, carrier_name, row_number() OVER (PARTITION BY carrier ORDER BY loaded_at DESC, carrier_name DESC) AS rn FROM clean
    ) WHERE rn = 1
),
ba AS (
    SELECT airport AS airport_code, airport_name FROM (
        SELECT airport, airport_name, row_number() OVER (PARTITION BY airport ORDER BY loaded_at DESC, airport_name DESC) AS rn FROM clean
    ) WHERE rn = 1
),
mc AS (
    SELECT carrier_code, carrier_name FROM carrier_dim WHERE carrier_code NOT IN (SELECT carrier_code FROM bc)
    UNION ALL SELECT carrier_code, carrier_name FROM bc
),
ma AS (
    SELECT airport_code, airport_name FROM airport_dim WHERE airport_code NOT IN (SELECT airport_code FROM ba)
    UNION ALL SELECT airport_code, airport_name FROM ba
)
SELECT 'carrier_dim' AS table_name, carrier_name AS name, count(DISTINCT carrier_code) AS codes FROM mc
WHERE carrier_name IS NOT NULL GROUP BY carrier_name HAVING count(DISTINCT carrier_code) > 1
UNION ALL
SELECT 'airport_dim', airport_name, count(DISTINCT airport_code) FROM ma
WHERE airport_name IS NOT NULL GROUP BY airport_name HAVING count(DISTINCT airport_code) > 1

-- Batch fact keys missing from the current dimensions.
WITH clean AS (
    SELECT year, month, carrier, carrier_name, airport, airport_name, arr_flights, arr_del15, carrier_ct, weather_ct, nas_ct, security_ct, late_aircraft_ct, arr_cancelled, arr_diverted, arr_delay, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay
    FROM delay_causes
    WHERE year IS NOT NULL AND month IS NOT NULL AND carrier IS NOT NULL AND carrier_name IS NOT NULL AND airport IS NOT NULL AND airport_name IS NOT NULL AND arr_flights IS NOT NULL AND arr_del15 IS NOT NULL AND carrier_ct IS NOT NULL AND weather_ct IS NOT NULL AND nas_ct IS NOT NULL AND security_ct IS NOT NULL AND late_aircraft_ct IS NOT NULL AND arr_cancelled IS NOT NULL AND arr_diverted IS NOT NULL AND arr_delay IS NOT NULL AND carrier_delay IS NOT NULL AND weather_delay IS NOT NULL AND nas_delay IS NOT NULL AND security_delay IS NOT NULL AND late_aircraft_delay IS NOT NULL AND NOT isnan(arr_flights) AND NOT isnan(arr_del15) AND NOT isnan(carrier_ct) AND NOT isnan(weather_ct) AND NOT isnan(nas_ct) AND NOT isnan(security_ct) AND NOT isnan(late_aircraft_ct) AND NOT isnan(arr_cancelled) AND NOT isnan(arr_diverted) AND NOT isnan(arr_delay) AND NOT isnan(carrier_delay) AND NOT isnan(weather_delay) AND NOT isnan(nas_delay) AND NOT isnan(security_delay) AND NOT isnan(late_aircraft_delay)
),
f AS (SELECT CAST(year * 100 + month AS INTEGER) AS time_id, carrier AS carrier_code, airport AS airport_code FROM clean)
SELECT 'time_id' AS column_name, CAST(time_id AS VARCHAR) AS value, count(*) AS rows FROM f
WHERE time_id IS NOT NULL AND time_id NOT IN (SELECT id FROM time_dim WHERE id IS NOT NULL) GROUP BY time_id
UNION ALL
SELECT 'carrier_code', carrier_code, count(*) FROM f
WHERE carrier_code IS NOT NULL AND carrier_code NOT IN (SELECT carrier_code FROM carrier_dim WHERE carrier_code IS NOT NULL) GROUP BY carrier_code
UNION ALL
SELECT 'airport_code', airport_code, count(*) FROM f
WHERE airport_code IS NOT NULL AND airport_code NOT IN (SELECT airport_code FROM airport_dim WHERE airport_code IS NOT NULL) GROUP BY airport_code

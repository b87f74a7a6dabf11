-- Carrier, airport, time and fact frames of the cleaned rows, labelled.
WITH clean AS (
    SELECT year, month, carrier, carrier_name, airport, airport_name, arr_flights, arr_del15, carrier_ct, weather_ct, nas_ct, security_ct, late_aircraft_ct, arr_cancelled, arr_diverted, arr_delay, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay
    FROM delay_causes
    WHERE year IS NOT NULL AND month IS NOT NULL AND carrier IS NOT NULL AND carrier_name IS NOT NULL AND airport IS NOT NULL AND airport_name IS NOT NULL AND arr_flights IS NOT NULL AND arr_del15 IS NOT NULL AND carrier_ct IS NOT NULL AND weather_ct IS NOT NULL AND nas_ct IS NOT NULL AND security_ct IS NOT NULL AND late_aircraft_ct IS NOT NULL AND arr_cancelled IS NOT NULL AND arr_diverted IS NOT NULL AND arr_delay IS NOT NULL AND carrier_delay IS NOT NULL AND weather_delay IS NOT NULL AND nas_delay IS NOT NULL AND security_delay IS NOT NULL AND late_aircraft_delay IS NOT NULL AND NOT isnan(arr_flights) AND NOT isnan(arr_del15) AND NOT isnan(carrier_ct) AND NOT isnan(weather_ct) AND NOT isnan(nas_ct) AND NOT isnan(security_ct) AND NOT isnan(late_aircraft_ct) AND NOT isnan(arr_cancelled) AND NOT isnan(arr_diverted) AND NOT isnan(arr_delay) AND NOT isnan(carrier_delay) AND NOT isnan(weather_delay) AND NOT isnan(nas_delay) AND NOT isnan(security_delay) AND NOT isnan(late_aircraft_delay)
)
SELECT DISTINCT 'carrier' AS frame, carrier, carrier_name, CAST(NULL AS VARCHAR) AS airport, CAST(NULL AS VARCHAR) AS airport_name,
       CAST(NULL AS INTEGER) AS id, CAST(NULL AS INTEGER) AS year, CAST(NULL AS INTEGER) AS month, CAST(NULL AS DOUBLE) AS arr_flights, CAST(NULL AS DOUBLE) AS arr_del15, CAST(NULL AS DOUBLE) AS carrier_ct, CAST(NULL AS DOUBLE) AS weather_ct, CAST(NULL AS DOUBLE) AS nas_ct, CAST(NULL AS DOUBLE) AS security_ct, CAST(NULL AS DOUBLE) AS late_aircraft_ct, CAST(NULL AS DOUBLE) AS arr_cancelled, CAST(NULL AS DOUBLE) AS arr_diverted, CAST(NULL AS DOUBLE) AS arr_delay, CAST(NULL AS DOUBLE) AS carrier_delay, CAST(NULL AS DOUBLE) AS weather_delay, CAST(NULL AS DOUBLE) AS nas_delay, CAST(NULL AS DOUBLE) AS security_delay, CAST(NULL AS DOUBLE) AS late_aircraft_delay
FROM clean
UNION ALL
SELECT DISTINCT 'airport', NULL, NULL, airport, airport_name, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM clean
UNION ALL
SELECT DISTINCT 'time', NULL, NULL, NULL, NULL, CAST(year * 100 + month AS INTEGER), year, month, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM clean
UNION ALL
SELECT 'fact', carrier, NULL, airport, NULL, CAST(year * 100 + month AS INTEGER), NULL, NULL, arr_flights, arr_del15, carrier_ct, weather_ct, nas_ct, security_ct, late_aircraft_ct, arr_cancelled, arr_diverted, arr_delay, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay FROM clean

-- Key, name and range violations of the cleaned delay batch.
WITH clean AS (
    SELECT year, month, carrier, carrier_name, airport, airport_name, arr_flights, arr_del15, carrier_ct, weather_ct, nas_ct, security_ct, late_aircraft_ct, arr_cancelled, arr_diverted, arr_delay, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay
    FROM delay_causes
    WHERE year IS NOT NULL AND month IS NOT NULL AND carrier IS NOT NULL AND carrier_name IS NOT NULL AND airport IS NOT NULL AND airport_name IS NOT NULL AND arr_flights IS NOT NULL AND arr_del15 IS NOT NULL AND carrier_ct IS NOT NULL AND weather_ct IS NOT NULL AND nas_ct IS NOT NULL AND security_ct IS NOT NULL AND late_aircraft_ct IS NOT NULL AND arr_cancelled IS NOT NULL AND arr_diverted IS NOT NULL AND arr_delay IS NOT NULL AND carrier_delay IS NOT NULL AND weather_delay IS NOT NULL AND nas_delay IS NOT NULL AND security_delay IS NOT NULL AND late_aircraft_delay IS NOT NULL AND NOT isnan(arr_flights) AND NOT isnan(arr_del15) AND NOT isnan(carrier_ct) AND NOT isnan(weather_ct) AND NOT isnan(nas_ct) AND NOT isnan(security_ct) AND NOT isnan(late_aircraft_ct) AND NOT isnan(arr_cancelled) AND NOT isnan(arr_diverted) AND NOT isnan(arr_delay) AND NOT isnan(carrier_delay) AND NOT isnan(weather_delay) AND NOT isnan(nas_delay) AND NOT isnan(security_delay) AND NOT isnan(late_aircraft_delay)
),
c_pairs AS (SELECT DISTINCT carrier AS code, carrier_name AS name FROM clean),
a_pairs AS (SELECT DISTINCT airport AS code, airport_name AS name FROM clean),
c_merged AS (
    SELECT carrier_code AS code, carrier_name AS name FROM carrier_dim WHERE carrier_code NOT IN (SELECT code FROM c_pairs)
    UNION ALL SELECT code, name FROM c_pairs
),
a_merged AS (
    SELECT airport_code AS code, airport_name AS name FROM airport_dim WHERE airport_code NOT IN (SELECT code FROM a_pairs)
    UNION ALL SELECT code, name FROM a_pairs
),
months AS (SELECT DISTINCT year, month FROM clean)
SELECT 'primary_key' AS "check", 'carrier_dim' AS table_name, code AS value, count(*) AS rows FROM c_pairs GROUP BY code HAVING code IS NULL OR count(*) > 1
UNION ALL SELECT 'primary_key', 'airport_dim', code, count(*) FROM a_pairs GROUP BY code HAVING code IS NULL OR count(*) > 1
UNION ALL SELECT 'unique', 'carrier_dim', name, count(*) FROM (SELECT DISTINCT code, name FROM c_merged WHERE name IS NOT NULL) GROUP BY name HAVING count(*) > 1
UNION ALL SELECT 'unique', 'airport_dim', name, count(*) FROM (SELECT DISTINCT code, name FROM a_merged WHERE name IS NOT NULL) GROUP BY name HAVING count(*) > 1
UNION ALL SELECT 'range', 'time_dim', CAST(CAST(year * 100 + month AS INTEGER) AS VARCHAR), count(*) FROM months
WHERE NOT (year BETWEEN 1000 AND 9999) OR NOT (month BETWEEN 1 AND 12) GROUP BY CAST(year * 100 + month AS INTEGER)

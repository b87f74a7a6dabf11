-- Key and name violations of the feed batches against the current dimensions.
WITH ap_pairs AS (SELECT DISTINCT iata AS code, name FROM airports WHERE iata IS NOT NULL),
al_pairs AS (SELECT DISTINCT icao AS code, name FROM airlines WHERE icao IS NOT NULL),
ap_merged AS (
    SELECT airport_code AS code, airport_name AS name FROM airport_dim WHERE airport_code NOT IN (SELECT code FROM ap_pairs)
    UNION ALL SELECT code, name FROM ap_pairs
),
al_merged AS (
    SELECT carrier_code AS code, carrier_name AS name FROM carrier_dim WHERE carrier_code NOT IN (SELECT code FROM al_pairs)
    UNION ALL SELECT code, name FROM al_pairs
)
SELECT 'primary_key' AS "check", 'airport_dim' AS table_name, code AS value, count(*) AS rows FROM ap_pairs GROUP BY code HAVING count(*) > 1
UNION ALL SELECT 'primary_key', 'carrier_dim', code, count(*) FROM al_pairs GROUP BY code HAVING count(*) > 1
UNION ALL SELECT 'unique', 'airport_dim', name, count(*) FROM (SELECT DISTINCT code, name FROM ap_merged WHERE name IS NOT NULL) GROUP BY name HAVING count(*) > 1
UNION ALL SELECT 'unique', 'carrier_dim', name, count(*) FROM (SELECT DISTINCT code, name FROM al_merged WHERE name IS NOT NULL) GROUP BY name HAVING count(*) > 1

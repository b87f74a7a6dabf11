-- The facts that stay: the largest id of each month, carrier and airport, and all facts without one of these.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY time_id, carrier_code, airport_code ORDER BY id DESC) AS rn FROM ot_delay_fact
) WHERE rn = 1 OR time_id IS NULL OR carrier_code IS NULL OR airport_code IS NULL

-- Per carrier: reporting span and months without facts.
WITH m AS (SELECT DISTINCT carrier_code, time_id FROM ot_delay_fact WHERE carrier_code IS NOT NULL AND time_id IS NOT NULL)
SELECT carrier_code, min(time_id) AS first_month, max(time_id) AS last_month, count(*) AS months_reported,
       CAST(((max(time_id) // 100) * 12 + max(time_id) % 100) - ((min(time_id) // 100) * 12 + min(time_id) % 100) + 1 - count(*) AS BIGINT) AS missing_months
FROM m GROUP BY carrier_code

-- Every carrier code and name pair with its first and last month.
SELECT carrier, carrier_name, min(CAST(year * 100 + month AS INTEGER)) AS first_month, max(CAST(year * 100 + month AS INTEGER)) AS last_month, count(*) AS rows
FROM delay_causes
WHERE carrier IS NOT NULL AND carrier_name IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
GROUP BY carrier, carrier_name

-- Delay grains delivered in two or more files.
SELECT year, month, carrier, airport, count(DISTINCT source_file) AS files, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM delay_causes
WHERE year IS NOT NULL AND month IS NOT NULL AND carrier IS NOT NULL AND airport IS NOT NULL
GROUP BY year, month, carrier, airport
HAVING count(DISTINCT source_file) > 1

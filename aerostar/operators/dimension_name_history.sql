-- Carrier and airport names as dated versions; a change of case, padding or Unicode form opens none.
WITH src AS (
    SELECT 'carrier' AS dimension, carrier AS code, carrier_name AS name, year, month, loaded_at FROM delay_causes
    UNION ALL
    SELECT 'airport', airport, airport_name, year, month, loaded_at FROM delay_causes
),
ranked AS (
    SELECT dimension, code, CAST(year * 100 + month AS INTEGER) AS month, name,
           row_number() OVER (PARTITION BY dimension, code, year * 100 + month ORDER BY loaded_at DESC, name DESC) AS rn
    FROM src WHERE code IS NOT NULL AND trim(name) <> '' AND year BETWEEN 1000 AND 9999 AND month BETWEEN 1 AND 12
),
monthly AS (SELECT dimension, code, month, name, lower(nfc_normalize(trim(name))) AS plain FROM ranked WHERE rn = 1),
flagged AS (
    SELECT *, CASE WHEN lag(plain) OVER (PARTITION BY dimension, code ORDER BY month) = plain THEN 0 ELSE 1 END AS changed
    FROM monthly
),
runs AS (SELECT *, sum(changed) OVER (PARTITION BY dimension, code ORDER BY month) AS version FROM flagged),
versions AS (
    SELECT dimension, code, version, arg_max(name, month) AS name, min(month) AS valid_from, max(month) AS last_month, count(*) AS months
    FROM runs GROUP BY dimension, code, version
),
followed AS (SELECT *, lead(valid_from) OVER (PARTITION BY dimension, code ORDER BY version) AS next_from FROM versions)
SELECT dimension, code, name, valid_from,
       CASE WHEN next_from IS NULL THEN last_month WHEN next_from % 100 = 1 THEN next_from - 89 ELSE next_from - 1 END AS valid_to,
       months, next_from IS NULL AS is_current
FROM followed

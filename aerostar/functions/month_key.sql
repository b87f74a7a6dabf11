-- Every delay row's year, month and yyyymm key.
SELECT year, month, CAST(year * 100 + month AS INTEGER) AS month_key
FROM delay_causes

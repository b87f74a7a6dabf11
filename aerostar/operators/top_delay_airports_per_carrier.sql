-- Per carrier and year, the three airports with the most delay minutes.
WITH a AS (
    SELECT carrier_code, CAST(time_id // 100 AS INTEGER) AS year, airport_code, sum(CAST(arr_delay AS DOUBLE)) AS minutes
    FROM ot_delay_fact WHERE time_id IS NOT NULL AND carrier_code IS NOT NULL AND airport_code IS NOT NULL
    GROUP BY carrier_code, CAST(time_id // 100 AS INTEGER), airport_code
),
r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY carrier_code, year ORDER BY minutes DESC, airport_code ASC) AS INTEGER) AS position
    FROM a WHERE minutes IS NOT NULL
)
SELECT carrier_code, year, position, airport_code, minutes FROM r WHERE position <= 3

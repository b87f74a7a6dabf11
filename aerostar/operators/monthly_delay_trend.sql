-- Network monthly totals with the late share and its trailing twelve-month value.
WITH m AS (
    SELECT time_id, sum(CAST(arr_flights AS DOUBLE)) AS arr_flights, sum(CAST(arr_del15 AS DOUBLE)) AS arr_del15,
           sum(CAST(arr_cancelled AS DOUBLE)) AS arr_cancelled, sum(CAST(arr_delay AS DOUBLE)) AS arr_delay,
           (time_id // 100) * 12 + time_id % 100 AS idx
    FROM ot_delay_fact WHERE time_id IS NOT NULL GROUP BY time_id
)
SELECT a.time_id, a.arr_flights, a.arr_del15, a.arr_cancelled, a.arr_delay,
       CASE WHEN a.arr_flights <> 0 THEN a.arr_del15 / a.arr_flights END AS late_share,
       (SELECT CASE WHEN sum(b.arr_flights) <> 0 THEN sum(b.arr_del15) / sum(b.arr_flights) END
        FROM m b WHERE b.idx BETWEEN a.idx - 11 AND a.idx) AS late_share_12m
FROM m a

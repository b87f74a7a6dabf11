-- Per route, minutes between the local departure and arrival clock times, and air time.
WITH clocks AS (
    SELECT origin, destination, air_time,
           CASE WHEN regexp_matches(dep_time, '^[0-9]{2}:[0-9]{2}$')
                     AND TRY_CAST(substr(dep_time, 4, 2) AS INTEGER) < 60
                     AND (TRY_CAST(substr(dep_time, 1, 2) AS INTEGER) < 24 OR dep_time = '24:00')
                THEN (TRY_CAST(substr(dep_time, 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(dep_time, 4, 2) AS INTEGER)) % 1440 END AS dep_min,
           CASE WHEN regexp_matches(arr_time, '^[0-9]{2}:[0-9]{2}$')
                     AND TRY_CAST(substr(arr_time, 4, 2) AS INTEGER) < 60
                     AND (TRY_CAST(substr(arr_time, 1, 2) AS INTEGER) < 24 OR arr_time = '24:00')
                THEN (TRY_CAST(substr(arr_time, 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(arr_time, 4, 2) AS INTEGER)) % 1440 END AS arr_min
    FROM flights
    WHERE origin IS NOT NULL AND destination IS NOT NULL
),
timed AS (
    SELECT origin, destination, air_time, ((arr_min - dep_min) % 1440 + 1440) % 1440 AS clock
    FROM clocks WHERE dep_min IS NOT NULL AND arr_min IS NOT NULL
)
SELECT origin, destination, count(*) AS timed_flights, avg(CAST(clock AS DOUBLE)) AS avg_clock_minutes,
       avg(air_time) AS avg_air_time
FROM timed GROUP BY origin, destination

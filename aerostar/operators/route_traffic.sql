-- Per directed route: flights, cancellations, mean air time and distance.
SELECT origin, destination, count(*) AS flights, count(*) FILTER (WHERE dep_time IS NULL) AS cancelled,
       avg(air_time) AS avg_air_time, avg(distance) AS avg_distance
FROM flights WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY origin, destination

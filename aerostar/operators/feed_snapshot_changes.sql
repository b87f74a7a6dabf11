-- Airlines added, removed or renamed between consecutive fetches.
WITH f AS (SELECT DISTINCT fetched_at FROM airlines),
fp AS (SELECT fetched_at, lag(fetched_at) OVER (ORDER BY fetched_at) AS prev FROM f),
snap AS (SELECT fetched_at, icao, max(name) AS name FROM airlines WHERE icao IS NOT NULL GROUP BY fetched_at, icao),
new_side AS (SELECT fp.fetched_at, s.icao, s.name FROM fp JOIN snap s ON s.fetched_at = fp.fetched_at WHERE fp.prev IS NOT NULL),
old_side AS (SELECT fp.fetched_at, s.icao, s.name FROM fp JOIN snap s ON s.fetched_at = fp.prev),
pairs AS (
    SELECT coalesce(n.fetched_at, o.fetched_at) AS fetched_at, coalesce(n.icao, o.icao) AS icao,
           o.icao IS NOT NULL AS in_old, n.icao IS NOT NULL AS in_new, o.name AS old_name, n.name AS new_name
    FROM new_side n FULL OUTER JOIN old_side o ON n.fetched_at = o.fetched_at AND n.icao = o.icao
)
SELECT fetched_at, icao,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'renamed' END AS change,
       old_name, new_name
FROM pairs WHERE NOT in_old OR NOT in_new OR old_name IS DISTINCT FROM new_name

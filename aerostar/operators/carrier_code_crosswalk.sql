-- Delay-file carrier codes matched to feed airlines through the feed's two-character code.
WITH codes AS (SELECT DISTINCT carrier FROM delay_causes WHERE carrier IS NOT NULL),
feed AS (
    SELECT code AS carrier, count(DISTINCT icao) AS matches, min(icao) AS icao
    FROM airlines WHERE code IS NOT NULL AND code <> '' AND icao IS NOT NULL
    GROUP BY code
)
SELECT c.carrier, coalesce(f.matches, 0) AS matches,
       CASE WHEN coalesce(f.matches, 0) = 1 THEN f.icao END AS icao,
       CASE WHEN coalesce(f.matches, 0) = 0 THEN 'none' WHEN f.matches = 1 THEN 'one' ELSE 'several' END AS status
FROM codes c LEFT JOIN feed f ON c.carrier = f.carrier

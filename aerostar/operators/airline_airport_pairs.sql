-- Every airline row paired with every airport row of the same country.
SELECT al.country, al.name AS airline_name, al.code, al.icao AS airline_icao, al.fetched_at AS airline_fetched_at,
       ap.name AS airport_name, ap.iata, ap.icao AS airport_icao, ap.lat, ap.lon, ap.alt, ap.fetched_at AS airport_fetched_at
FROM airlines al JOIN airports ap ON al.country = ap.country

-- Distinct feed airline pairs with a non-NULL ICAO code.
SELECT DISTINCT icao AS carrier_code, name AS carrier_name FROM airlines WHERE icao IS NOT NULL

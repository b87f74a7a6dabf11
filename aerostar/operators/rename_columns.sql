-- Delay rows with carrier and airport renamed by whole name.
SELECT year, month, carrier AS carrier_code, carrier_name, airport AS airport_code, airport_name, arr_flights, arr_del15, carrier_ct, weather_ct, nas_ct, security_ct, late_aircraft_ct, arr_cancelled, arr_diverted, arr_delay, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay, source_file, loaded_at
FROM delay_causes

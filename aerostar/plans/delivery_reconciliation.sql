-- Per delivered delay file: rows received, dropped as incomplete, quarantined for their month, and loaded.
WITH judged AS (
    SELECT source_file, year BETWEEN 1000 AND 9999 AND month BETWEEN 1 AND 12 AS in_range,
        year IS NOT NULL AND month IS NOT NULL AND carrier IS NOT NULL AND carrier_name IS NOT NULL AND airport IS NOT NULL AND airport_name IS NOT NULL AND arr_flights IS NOT NULL AND arr_del15 IS NOT NULL AND carrier_ct IS NOT NULL AND weather_ct IS NOT NULL AND nas_ct IS NOT NULL AND security_ct IS NOT NULL AND late_aircraft_ct IS NOT NULL AND arr_cancelled IS NOT NULL AND arr_diverted IS NOT NULL AND arr_delay IS NOT NULL AND carrier_delay IS NOT NULL AND weather_delay IS NOT NULL AND nas_delay IS NOT NULL AND security_delay IS NOT NULL AND late_aircraft_delay IS NOT NULL AND NOT isnan(arr_flights) AND NOT isnan(arr_del15) AND NOT isnan(carrier_ct) AND NOT isnan(weather_ct) AND NOT isnan(nas_ct) AND NOT isnan(security_ct) AND NOT isnan(late_aircraft_ct) AND NOT isnan(arr_cancelled) AND NOT isnan(arr_diverted) AND NOT isnan(arr_delay) AND NOT isnan(carrier_delay) AND NOT isnan(weather_delay) AND NOT isnan(nas_delay) AND NOT isnan(security_delay) AND NOT isnan(late_aircraft_delay) AS complete
    FROM delay_causes
)
SELECT source_file, count(*) AS rows_received, count(*) FILTER (NOT complete) AS rows_dropped,
    count(*) FILTER (complete AND NOT in_range) AS rows_quarantined, count(*) FILTER (complete AND in_range) AS facts_loaded
FROM judged GROUP BY source_file

"""Column lists, table schemas and bounds of the delay lake and its warehouse.

The delay file has 21 columns: the reporting month, the carrier and airport with
their names, and fifteen measures. The warehouse is a star schema of three
dimensions (carrier, airport, month) and one fact table holding the measures as
4-byte floats.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The fifteen measures of the delay file, in file order.
MEASURES = [
    "arr_flights",
    "arr_del15",
    "carrier_ct",
    "weather_ct",
    "nas_ct",
    "security_ct",
    "late_aircraft_ct",
    "arr_cancelled",
    "arr_diverted",
    "arr_delay",
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
]

# The six descriptive columns of the delay file, in file order.
DELAY_KEYS = ["year", "month", "carrier", "carrier_name", "airport", "airport_name"]

# All 21 delay file columns, in file order.
DELAY_COLUMNS = DELAY_KEYS + MEASURES

# The grain of one delay line: a reporting month, a carrier and an airport.
DELAY_GRAIN = ["year", "month", "carrier", "airport"]

# The five causes a delay minute is attributed to.
CAUSE_DELAYS = ["carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay"]

DELAY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("carrier_name", T.StringType()),
        T.StructField("airport", T.StringType()),
        T.StructField("airport_name", T.StringType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)

CARRIER_DIM_SCHEMA = T.StructType(
    [T.StructField("carrier_code", T.StringType()), T.StructField("carrier_name", T.StringType())]
)
AIRPORT_DIM_SCHEMA = T.StructType(
    [T.StructField("airport_code", T.StringType()), T.StructField("airport_name", T.StringType())]
)
TIME_DIM_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)
FACT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("time_id", T.IntegerType()),
        T.StructField("carrier_code", T.StringType()),
        T.StructField("airport_code", T.StringType()),
    ]
    + [T.StructField(m, T.FloatType()) for m in MEASURES]
)

FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField("flight_number", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("dep_time", T.StringType()),
        T.StructField("arr_time", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("air_time", T.DoubleType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("airline_name", T.StringType()),
    ]
)

# Typed target of the landed airport feed.
AIRPORT_FEED_TYPES = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("iata", T.StringType()),
        T.StructField("icao", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("alt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

MART_COUNT_SCHEMA = T.StructType(
    [T.StructField("country", T.StringType()), T.StructField("count", T.IntegerType())]
)
MART_RATIO_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("airlines_count", T.IntegerType()),
        T.StructField("airports_count", T.IntegerType()),
        T.StructField("avg_airlines_per_airport", T.DoubleType()),
    ]
)

# Warehouse tables by name, with their schemas and primary keys.
STAR_TABLES = {
    "carrier_dim": (CARRIER_DIM_SCHEMA, "carrier_code"),
    "airport_dim": (AIRPORT_DIM_SCHEMA, "airport_code"),
    "time_dim": (TIME_DIM_SCHEMA, "id"),
    "ot_delay_fact": (FACT_SCHEMA, "id"),
}

# Every table the warehouse holds: flight records, the star schema and the country marts.
WAREHOUSE_TABLES = {
    "flight_data": FLIGHT_SCHEMA,
    "carrier_dim": CARRIER_DIM_SCHEMA,
    "airport_dim": AIRPORT_DIM_SCHEMA,
    "time_dim": TIME_DIM_SCHEMA,
    "ot_delay_fact": FACT_SCHEMA,
    "airports_per_country": MART_COUNT_SCHEMA,
    "airlines_per_country": MART_COUNT_SCHEMA,
    "avg_airlines_per_airport": MART_RATIO_SCHEMA,
}

# Allowed ranges of the month dimension, bounds included.
YEAR_RANGE = (1000, 9999)
MONTH_RANGE = (1, 12)

INT_MAX = 2147483647

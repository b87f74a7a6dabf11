"""Publishing the three per-country marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.operators import marts
from aerostar.plans.warehouse import Warehouse
from aerostar.schemas import MART_COUNT_SCHEMA, MART_RATIO_SCHEMA

MART_SCHEMAS = {
    "airports_per_country": MART_COUNT_SCHEMA,
    "airlines_per_country": MART_COUNT_SCHEMA,
    "avg_airlines_per_airport": MART_RATIO_SCHEMA,
}


def _declared(df: DataFrame, name: str) -> DataFrame:
    schema = MART_SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def publish_marts(warehouse: Warehouse, airports: DataFrame, airlines: DataFrame, show: bool = False) -> DataFrame:
    """Compute and replace the three country marts; return them read back as one labelled frame.

    Counts are narrowed to INT (an overflow raises, and all three marts stay
    as they were) and each mart keeps its declared columns. With ``show`` the ten
    largest rows of each published mart are printed.
    """
    computed = {
        "airports_per_country": marts.mart_casts(marts.airports_per_country(airports)),
        "airlines_per_country": marts.mart_casts(marts.airlines_per_country(airlines)),
        "avg_airlines_per_airport": marts.avg_airlines_per_airport(airlines, airports),
    }
    with warehouse.all_or_nothing():
        for name, df in computed.items():
            warehouse.replace(name, _declared(df, name))
    if show:
        for name, metric in (("airports_per_country", "count"), ("airlines_per_country", "count"), ("avg_airlines_per_airport", "avg_airlines_per_airport")):
            marts.top_rows(warehouse.read(name), metric).show(truncate=False)
    return read_marts(warehouse)


def read_marts(warehouse: Warehouse) -> DataFrame:
    """The three published marts as ``mart, country, count, airlines_count, airports_count, avg_airlines_per_airport``."""
    null_int = F.lit(None).cast("int")
    null_double = F.lit(None).cast("double")
    ap = warehouse.read("airports_per_country")
    al = warehouse.read("airlines_per_country")
    ratio = warehouse.read("avg_airlines_per_airport")
    return (
        ap.select(F.lit("airports_per_country").alias("mart"), "country", "count",
                  null_int.alias("airlines_count"), null_int.alias("airports_count"), null_double.alias("avg_airlines_per_airport"))
        .unionByName(al.select(F.lit("airlines_per_country").alias("mart"), "country", "count",
                               null_int.alias("airlines_count"), null_int.alias("airports_count"), null_double.alias("avg_airlines_per_airport")))
        .unionByName(ratio.select(F.lit("avg_airlines_per_airport").alias("mart"), "country", null_int.alias("count"),
                                  "airlines_count", "airports_count", "avg_airlines_per_airport"))
    )

"""Splitting cleaned delay rows into the star schema's dimensions and facts.

Dimensions are distinct projections (a partial aggregate per task, then one
shuffle of the already-reduced rows). Facts need no lookup: the month key and
both codes are computed from the row itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.functions.expressions import month_key
from aerostar.schemas import MEASURES


def carrier_pairs(clean: DataFrame) -> DataFrame:
    """Distinct exact (carrier, carrier_name) pairs; a code with two names gives two rows."""
    return clean.select("carrier", "carrier_name").distinct()


def airport_pairs(clean: DataFrame) -> DataFrame:
    """Distinct exact (airport, airport_name) pairs."""
    return clean.select("airport", "airport_name").distinct()


def batch_months(clean: DataFrame) -> DataFrame:
    """Distinct reporting months with ``id = year * 100 + month``; gaps are not filled."""
    return clean.select("year", "month").distinct().select(month_key().alias("id"), "year", "month")


def months_by_id(clean: DataFrame) -> DataFrame:
    """The batch's months with one row per id; of two that share one, such as 2020-12 and 2019-112, the later year stays."""
    latest = batch_months(clean).groupBy("id").agg(F.max(F.struct("year", "month")).alias("_m"))
    return latest.select("id", "_m.year", "_m.month")


def delay_fact(clean: DataFrame) -> DataFrame:
    """One fact per cleaned row: ``time_id``, both codes as given and the 15 measures as DOUBLE."""
    return clean.select(
        month_key().alias("time_id"),
        "carrier",
        "airport",
        *[F.col(m).cast("double").alias(m) for m in MEASURES],
    )


def fact_batch(clean: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Facts in warehouse shape: ``time_id, carrier_code, airport_code`` and 4-byte float measures."""
    extra = extra or []
    return clean.select(
        month_key().alias("time_id"),
        F.col("carrier").alias("carrier_code"),
        F.col("airport").alias("airport_code"),
        *[F.col(m).cast("float").alias(m) for m in MEASURES],
        *extra,
    )


STAR_SPLIT_COLUMNS = [
    "frame", "carrier", "carrier_name", "airport", "airport_name", "id", "year", "month", *MEASURES,
]


def star_split(clean: DataFrame) -> DataFrame:
    """Carrier, airport, time and fact frames of one cleaned batch as one labelled frame.

    ``frame`` names the part; columns a part does not use are NULL. The cleaned
    input should be persisted or checkpointed by the caller when it is costly,
    as all four parts read it.
    """
    def shape(df: DataFrame, frame: str) -> DataFrame:
        cols = []
        for c in STAR_SPLIT_COLUMNS:
            if c == "frame":
                cols.append(F.lit(frame).alias("frame"))
            elif c in df.columns:
                cols.append(F.col(c))
            else:
                dtype = {"id": "int", "year": "int", "month": "int"}.get(c, "double" if c in MEASURES else "string")
                cols.append(F.lit(None).cast(dtype).alias(c))
        return df.select(*cols)

    facts = delay_fact(clean).withColumnRenamed("time_id", "id")
    return (
        shape(carrier_pairs(clean), "carrier")
        .unionByName(shape(airport_pairs(clean), "airport"))
        .unionByName(shape(batch_months(clean), "time"))
        .unionByName(shape(facts, "fact"))
    )

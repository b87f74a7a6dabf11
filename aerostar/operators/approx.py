"""Approximate aggregates with stated error bounds.

Both use mergeable sketches (HyperLogLog++ and Greenwald-Khanna summaries)
that Spark aggregates partially in every task, so a carrier or airport with a
large share of the rows never gathers its values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_airports_per_carrier(delays: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct airport codes per carrier (exact comparison of codes).

    ``relative_sd`` is the sketch's relative standard deviation; 0.01 keeps
    estimates well inside a 5 % relative error.
    """
    rows = delays.filter(F.col("carrier").isNotNull() & F.col("airport").isNotNull())
    return rows.groupBy("carrier").agg(F.approx_count_distinct("airport", rsd=relative_sd).alias("airports_estimate"))


def approx_delay_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per airport: count, approximate median and 90th percentile of delay minutes per arriving flight.

    Each quantile is one of the airport's values; its rank error is at most
    ``n / accuracy``.
    """
    rows = facts.filter(
        F.col("airport_code").isNotNull() & F.col("arr_delay").isNotNull() & (F.col("arr_flights") > 0)
    ).select("airport_code", (F.col("arr_delay").cast("double") / F.col("arr_flights").cast("double")).alias("v"))
    agg = rows.groupBy("airport_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("airport_code", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))

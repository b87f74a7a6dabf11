"""Comparing the warehouse's facts with the delay figures they were loaded from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.operators.cleaning import clean_delays_keep
from aerostar.plans.delays import GRAIN, in_range_months, latest_per_grain
from aerostar.schemas import MEASURES


def warehouse_lake_audit(delays: DataFrame, facts: DataFrame) -> DataFrame:
    """Every month, carrier and airport for which the facts are not exactly the latest delivered figures.

    ``status`` is the first that applies: ``missing`` (delivered but not in the
    warehouse), ``unsupported`` (in the warehouse but never delivered),
    ``outdated`` (some fact differs in a measure) or ``repeated``. ``facts``
    counts the warehouse's facts and ``outdated_facts`` those that differ. NULL
    and NaN measures equal nothing. Facts without a month, carrier or airport
    are unsupported, those with the same gaps together.

    Equal facts are counted before the tables meet, so a fact loaded very many
    times is one row by then.
    """
    lake = latest_per_grain(in_range_months(clean_delays_keep(delays, ["loaded_at"]))).select(*GRAIN, F.struct(*MEASURES).alias("lake"))
    counted = facts.groupBy(*GRAIN, *MEASURES).agg(F.count("*").alias("copies")).select(*GRAIN, "copies", F.struct(*MEASURES).alias("fact"))
    same = reduce(Column.__and__, [F.coalesce((F.col(f"fact.{m}") == F.col(f"lake.{m}")) & ~F.isnan(f"fact.{m}"), F.lit(False)) for m in MEASURES])
    both = counted.join(lake, GRAIN, "full_outer").select(*GRAIN, "copies", F.col("lake").isNotNull().alias("delivered"), same.alias("same"))
    found = both.groupBy(*GRAIN).agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("facts"),
        F.max("delivered").alias("delivered"),
        F.coalesce(F.sum(F.when(~F.col("same"), F.col("copies"))), F.lit(0)).alias("differing"),
    )
    status = F.when(F.col("facts") == 0, "missing").when(~F.col("delivered"), "unsupported").when(F.col("differing") > 0, "outdated").when(F.col("facts") > 1, "repeated")
    out = found.select(*GRAIN, status.alias("status"), "facts", F.when(F.col("delivered"), F.col("differing")).alias("outdated_facts"))
    return out.filter("status IS NOT NULL")

"""Delay and efficiency reports over the warehouse facts.

Every report aggregates the facts first (partial aggregates per task, so hot
carriers or airports cost one row per task in the shuffle) and only then joins
names or ranks the much smaller aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostar.functions.expressions import count_ratio, key_from_index, month_index, year_of_key
from aerostar.schemas import CAUSE_DELAYS


def _dsum(c: str) -> F.Column:
    return F.sum(F.col(c).cast("double"))


def carrier_reporting_gaps(facts: DataFrame) -> DataFrame:
    """Per carrier: first and last month, distinct months reported and calendar months missing in between."""
    rows = facts.filter(F.col("carrier_code").isNotNull() & F.col("time_id").isNotNull())
    months = rows.select("carrier_code", "time_id").distinct()
    per = months.groupBy("carrier_code").agg(
        F.min("time_id").alias("first_month"),
        F.max("time_id").alias("last_month"),
        F.count(F.lit(1)).alias("months_reported"),
    )
    span = month_index("last_month") - month_index("first_month") + 1
    return per.withColumn("missing_months", (span - F.col("months_reported")).cast("long"))


def carrier_yearly_performance(facts: DataFrame, carrier_dim: DataFrame) -> DataFrame:
    """Per carrier and year: arrivals, late, cancelled and diverted sums and their rates, with the carrier's name."""
    rows = facts.filter(F.col("carrier_code").isNotNull() & F.col("time_id").isNotNull())
    agg = rows.groupBy("carrier_code", year_of_key("time_id").alias("year")).agg(
        _dsum("arr_flights").alias("arr_flights"),
        _dsum("arr_del15").alias("arr_del15"),
        _dsum("arr_cancelled").alias("arr_cancelled"),
        _dsum("arr_diverted").alias("arr_diverted"),
    )
    names = carrier_dim.select("carrier_code", "carrier_name")
    joined = agg.join(names, "carrier_code", "left")
    return joined.select(
        "carrier_code",
        "year",
        "carrier_name",
        "arr_flights",
        "arr_del15",
        "arr_cancelled",
        "arr_diverted",
        (F.lit(1.0) - count_ratio("arr_del15", "arr_flights")).alias("on_time_rate"),
        count_ratio("arr_cancelled", "arr_flights").alias("cancel_rate"),
        count_ratio("arr_diverted", "arr_flights").alias("divert_rate"),
    )


def delay_cause_shares(facts: DataFrame) -> DataFrame:
    """Per carrier and year: total delay minutes and the share of each of the five causes."""
    rows = facts.filter(F.col("carrier_code").isNotNull() & F.col("time_id").isNotNull())
    agg = rows.groupBy("carrier_code", year_of_key("time_id").alias("year")).agg(
        *[_dsum(c).alias(c) for c in CAUSE_DELAYS]
    )
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in CAUSE_DELAYS), F.lit(0.0))
    agg = agg.withColumn("total_minutes", total)
    shares = [
        F.when(F.col("total_minutes") == 0, F.lit(None).cast("double"))
        .otherwise(F.coalesce(F.col(c), F.lit(0.0)) / F.col("total_minutes"))
        .alias(c.replace("_delay", "_share"))
        for c in CAUSE_DELAYS
    ]
    return agg.select("carrier_code", "year", "total_minutes", *shares)


def airport_delay_ranking(facts: DataFrame, airport_dim: DataFrame) -> DataFrame:
    """Airports ranked within each year by delay minutes per arriving flight, worst first; ties share a rank.

    The window runs over one row per (year, airport), so a year partition
    holds as many rows as airports reported that year.
    """
    rows = facts.filter(F.col("airport_code").isNotNull() & F.col("time_id").isNotNull())
    agg = rows.groupBy(year_of_key("time_id").alias("year"), "airport_code").agg(
        _dsum("arr_flights").alias("flights"), _dsum("arr_delay").alias("minutes")
    )
    agg = agg.filter((F.col("flights") > 0) & F.col("minutes").isNotNull()).withColumn(
        "minutes_per_flight", F.col("minutes") / F.col("flights")
    )
    ranked = agg.withColumn(
        "rank", F.rank().over(Window.partitionBy("year").orderBy(F.col("minutes_per_flight").desc())).cast("int")
    )
    names = airport_dim.select("airport_code", "airport_name")
    return ranked.join(names, "airport_code", "left").select(
        "year", "airport_code", "airport_name", "flights", "minutes_per_flight", "rank"
    )


def monthly_delay_trend(facts: DataFrame) -> DataFrame:
    """Network-wide monthly totals, the late share and its trailing twelve-month value.

    The trailing value is computed without a global window: each month's sums
    are copied to the twelve months whose window holds it, then summed per
    target month. Work stays spread over partitions however long the history.
    """
    rows = facts.filter(F.col("time_id").isNotNull())
    monthly = rows.groupBy("time_id").agg(
        _dsum("arr_flights").alias("arr_flights"),
        _dsum("arr_del15").alias("arr_del15"),
        _dsum("arr_cancelled").alias("arr_cancelled"),
        _dsum("arr_delay").alias("arr_delay"),
    )
    spread = monthly.select(
        month_index("time_id").alias("_index"),
        F.explode(F.sequence(F.lit(0), F.lit(11))).alias("_step"),
        "arr_flights",
        "arr_del15",
    ).withColumn("_target", F.col("_index") + F.col("_step"))
    trailing = spread.groupBy(key_from_index(F.col("_target")).alias("time_id")).agg(
        F.sum("arr_del15").alias("_del12"), F.sum("arr_flights").alias("_fl12")
    )
    out = monthly.join(trailing, "time_id", "left")
    return out.select(
        "time_id",
        "arr_flights",
        "arr_del15",
        "arr_cancelled",
        "arr_delay",
        count_ratio("arr_del15", "arr_flights").alias("late_share"),
        count_ratio("_del12", "_fl12").alias("late_share_12m"),
    )


def delay_rollup(facts: DataFrame) -> DataFrame:
    """Arrivals and delay minutes by year (level 1), year and carrier (2), and year, carrier and airport (3).

    Level 3 is aggregated from the facts; each higher level is aggregated from
    the level below, so the facts are scanned and shuffled once.
    """
    rows = facts.filter(F.col("time_id").isNotNull() & F.col("carrier_code").isNotNull() & F.col("airport_code").isNotNull())
    l3 = rows.groupBy(year_of_key("time_id").alias("year"), "carrier_code", "airport_code").agg(
        _dsum("arr_flights").alias("arr_flights"), _dsum("arr_delay").alias("arr_delay")
    )
    l2 = l3.groupBy("year", "carrier_code").agg(F.sum("arr_flights").alias("arr_flights"), F.sum("arr_delay").alias("arr_delay"))
    l1 = l2.groupBy("year").agg(F.sum("arr_flights").alias("arr_flights"), F.sum("arr_delay").alias("arr_delay"))
    null_s = F.lit(None).cast("string")
    return (
        l3.select(F.lit(3).alias("level"), "year", "carrier_code", "airport_code", "arr_flights", "arr_delay")
        .unionByName(l2.select(F.lit(2).alias("level"), "year", "carrier_code", null_s.alias("airport_code"), "arr_flights", "arr_delay"))
        .unionByName(l1.select(F.lit(1).alias("level"), "year", null_s.alias("carrier_code"), null_s.alias("airport_code"), "arr_flights", "arr_delay"))
    )


def top_delay_airports_per_carrier(facts: DataFrame, n: int = 3) -> DataFrame:
    """Per carrier and year, the ``n`` airports with the most arrival delay minutes (ties by code)."""
    rows = facts.filter(F.col("time_id").isNotNull() & F.col("carrier_code").isNotNull() & F.col("airport_code").isNotNull())
    agg = rows.groupBy("carrier_code", year_of_key("time_id").alias("year"), "airport_code").agg(
        _dsum("arr_delay").alias("minutes")
    ).filter(F.col("minutes").isNotNull())
    order = Window.partitionBy("carrier_code", "year").orderBy(F.col("minutes").desc(), F.col("airport_code").asc())
    ranked = agg.withColumn("position", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("position") <= n).select("carrier_code", "year", "position", "airport_code", "minutes")


CAUSE_COUNTS = ["carrier_ct", "weather_ct", "nas_ct", "security_ct", "late_aircraft_ct"]


def late_cause_counts(facts: DataFrame) -> DataFrame:
    """Per carrier and year: late arrivals attributed to each of the five causes and each cause's share.

    The ``*_ct`` measures split every late arrival over its causes; their sum
    is ``late_arrivals``. Shares are NULL when no late arrival was attributed.
    """
    rows = facts.filter(F.col("carrier_code").isNotNull() & F.col("time_id").isNotNull())
    agg = rows.groupBy("carrier_code", year_of_key("time_id").alias("year")).agg(
        *[_dsum(c).alias(c) for c in CAUSE_COUNTS]
    )
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in CAUSE_COUNTS), F.lit(0.0))
    agg = agg.withColumn("late_arrivals", total)
    shares = [
        F.when(F.col("late_arrivals") == 0, F.lit(None).cast("double"))
        .otherwise(F.coalesce(F.col(c), F.lit(0.0)) / F.col("late_arrivals"))
        .alias(c.replace("_ct", "_share"))
        for c in CAUSE_COUNTS
    ]
    return agg.select("carrier_code", "year", "late_arrivals", *shares)


def carrier_on_time_by_airport(facts: DataFrame) -> DataFrame:
    """Per carrier, airport and year: the on-time rate against the carrier's network-wide rate that year.

    The per-airport sums are aggregated once; the carrier's network sums are
    aggregated from them (one row per airport), so the facts are scanned and
    shuffled once. Rates are NULL where arrivals are 0 or unknown.
    """
    rows = facts.filter(F.col("carrier_code").isNotNull() & F.col("airport_code").isNotNull() & F.col("time_id").isNotNull())
    per_airport = rows.groupBy("carrier_code", "airport_code", year_of_key("time_id").alias("year")).agg(
        _dsum("arr_flights").alias("arr_flights"), _dsum("arr_del15").alias("arr_del15")
    )
    network = per_airport.groupBy("carrier_code", "year").agg(
        F.sum("arr_flights").alias("_net_flights"), F.sum("arr_del15").alias("_net_del15")
    )
    joined = per_airport.join(network, ["carrier_code", "year"], "inner")
    on_time = F.lit(1.0) - count_ratio("arr_del15", "arr_flights")
    network_on_time = F.lit(1.0) - count_ratio("_net_del15", "_net_flights")
    return joined.select(
        "carrier_code",
        "airport_code",
        "year",
        "arr_flights",
        "arr_del15",
        on_time.alias("on_time_rate"),
        network_on_time.alias("network_on_time_rate"),
        (on_time - network_on_time).alias("difference"),
    )

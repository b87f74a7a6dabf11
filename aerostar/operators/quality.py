"""Data-quality checks that stand in for database constraints.

Each check returns the offending rows, so a load can refuse a batch before it
writes anything. Every check first reduces its input with a partial aggregate
(one row per key and task), so a hot key costs one row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.schemas import MONTH_RANGE, YEAR_RANGE


def key_violations(frame: DataFrame, key: str, table_name: str) -> DataFrame:
    """Primary-key check: key values that are NULL or held by two or more rows of ``frame``.

    Columns: ``table_name, code, rows``.
    """
    counts = frame.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col(key).isNull() | (F.col("rows") > 1)).select(
        F.lit(table_name).alias("table_name"), F.col(key).cast("string").alias("code"), "rows"
    )


def name_violations(dim: DataFrame, code: str, name: str, table_name: str) -> DataFrame:
    """Uniqueness check: non-NULL names held by two or more codes. Columns: ``table_name, name, codes``."""
    pairs = dim.filter(F.col(name).isNotNull()).select(code, name).distinct()
    counts = pairs.groupBy(name).agg(F.count(F.lit(1)).alias("codes"))
    return counts.filter(F.col("codes") > 1).select(
        F.lit(table_name).alias("table_name"), F.col(name).alias("name"), "codes"
    )


def range_violations(months: DataFrame, year: str = "year", month: str = "month") -> DataFrame:
    """Range check: rows whose year lies outside 1000..9999 or month outside 1..12; NULL passes."""
    y_lo, y_hi = YEAR_RANGE
    m_lo, m_hi = MONTH_RANGE
    bad = (~F.col(year).between(y_lo, y_hi)) | (~F.col(month).between(m_lo, m_hi))
    return months.filter(F.coalesce(bad, F.lit(False)))


def dimension_rows(clean: DataFrame, *more: str) -> DataFrame:
    """Each cleaned row's carrier and airport as rows of ``table_name, code, name`` and the ``more`` columns, from one read."""
    part = lambda table, code, name: F.struct(F.lit(table).alias("table_name"), F.col(code).alias("code"), F.col(name).alias("name"))
    parts = F.array(part("carrier_dim", "carrier", "carrier_name"), part("airport_dim", "airport", "airport_name"))
    return clean.select(F.explode(parts).alias("_d"), *more).select("_d.*", *more)


def batch_key_violations(clean: DataFrame) -> DataFrame:
    """Primary-key check of one cleaned delay batch's carrier and airport frames."""
    counts = dimension_rows(clean).distinct().groupBy("table_name", "code").agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("code").isNull() | (F.col("rows") > 1))


def merged_name_violations(clean: DataFrame, carrier_dim: DataFrame, airport_dim: DataFrame) -> DataFrame:
    """Names held by two or more codes once each code of the batch has taken its latest-loaded name.

    The batch is read once and reduced to a row per code before it meets the
    dimensions. Columns: ``table_name, name, codes``.
    """
    latest = dimension_rows(clean, "loaded_at").groupBy("table_name", "code").agg(F.max(F.struct("loaded_at", "name")).alias("_new"))
    held = carrier_dim.select(F.lit("carrier_dim").alias("table_name"), F.col("carrier_code").alias("code"), F.col("carrier_name").alias("_old"))
    held = held.unionByName(airport_dim.select(F.lit("airport_dim").alias("table_name"), F.col("airport_code").alias("code"), F.col("airport_name").alias("_old")))
    name = F.when(F.col("_new").isNotNull(), F.col("_new.name")).otherwise(F.col("_old"))
    pairs = held.join(latest, ["table_name", "code"], "full_outer").select("table_name", "code", name.alias("name"))
    counts = pairs.filter(F.col("name").isNotNull()).distinct().groupBy("table_name", "name").agg(F.count(F.lit(1)).alias("codes"))
    return counts.filter(F.col("codes") > 1)


def batch_range_violations(clean: DataFrame) -> DataFrame:
    """Range check of one cleaned delay batch's distinct months: ``year, month, id``."""
    months = clean.select("year", "month").distinct()
    return range_violations(months).select(
        "year", "month", (F.col("year") * 100 + F.col("month")).cast("int").alias("id")
    )


def batch_foreign_key_violations(facts: DataFrame, carrier_dim: DataFrame, airport_dim: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Foreign-key check of warehouse-shaped facts against the three dimensions; NULL keys pass.

    The facts are read once: each gives its three keys, which are counted
    before the join. Columns: ``column_name, value, rows``.
    """
    dims = {"time_id": time_dim.select("id"), "carrier_code": carrier_dim.select("carrier_code"), "airport_code": airport_dim.select("airport_code")}
    key = lambda name: F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value"))
    keys = facts.select(F.explode(F.array(*map(key, dims))).alias("_k")).select("_k.*").filter(F.col("value").isNotNull())
    counts = keys.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    for name, dim in dims.items():
        known = dim.toDF("value").select(F.lit(name).alias("column_name"), F.col("value").cast("string"))
        counts = counts.join(known, ["column_name", "value"], "left_anti")
    return counts


def airport_feed_coverage(airport_dim: DataFrame, airports: DataFrame) -> DataFrame:
    """Which warehouse airports the airport feed covers, and which feed airports the warehouse lacks.

    Codes compare exactly. The feed is reduced to one row per IATA code
    before the full outer join, so the join moves distinct codes only.
    Columns: ``airport_code, airport_name, feed_rows, status`` with status
    ``both``, ``warehouse_only`` or ``feed_only``.
    """
    feed = airports.filter(F.col("iata").isNotNull()).groupBy(F.col("iata").alias("airport_code")).agg(
        F.count(F.lit(1)).alias("feed_rows")
    )
    dim = airport_dim.select("airport_code", "airport_name", F.lit(True).alias("_in_dim"))
    joined = dim.join(feed, "airport_code", "full_outer")
    status = (
        F.when(F.col("_in_dim").isNotNull() & F.col("feed_rows").isNotNull(), F.lit("both"))
        .when(F.col("_in_dim").isNotNull(), F.lit("warehouse_only"))
        .otherwise(F.lit("feed_only"))
    )
    return joined.select(
        "airport_code", "airport_name", F.coalesce(F.col("feed_rows"), F.lit(0)).cast("long").alias("feed_rows"), status.alias("status")
    )


def carrier_code_crosswalk(delays: DataFrame, airlines: DataFrame) -> DataFrame:
    """Delay-file carrier codes matched to feed airlines through the feed's two-character code.

    Codes compare exactly; feed rows without a code ('' or NULL) or without an
    ICAO code never match. Both sides are reduced to distinct codes (and
    distinct code, ICAO pairs) before the join. Columns: ``carrier, matches``
    (distinct ICAO codes found), ``icao`` (the match when there is exactly one)
    and ``status`` (``none``, ``one`` or ``several``).
    """
    codes = delays.filter(F.col("carrier").isNotNull()).select("carrier").distinct()
    feed = (
        airlines.filter(F.col("code").isNotNull() & (F.col("code") != "") & F.col("icao").isNotNull())
        .select(F.col("code").alias("carrier"), "icao")
        .distinct()
        .groupBy("carrier")
        .agg(F.count(F.lit(1)).alias("matches"), F.min("icao").alias("_icao"))
    )
    joined = codes.join(feed, "carrier", "left")
    matches = F.coalesce(F.col("matches"), F.lit(0)).cast("long")
    return joined.select(
        "carrier",
        matches.alias("matches"),
        F.when(matches == 1, F.col("_icao")).alias("icao"),
        F.when(matches == 0, F.lit("none")).when(matches == 1, F.lit("one")).otherwise(F.lit("several")).alias("status"),
    )

"""How delay lines and feed rows change over deliveries.

Delay lines are restated in later monthly files and feeds are fetched
repeatedly; these jobs track names over time, restatements, the latest version
of each line and changes between feed fetches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostar.functions.expressions import month_key
from aerostar.schemas import DELAY_COLUMNS, DELAY_GRAIN, MEASURES


def carrier_name_history(delays: DataFrame) -> DataFrame:
    """Every exact (carrier, carrier_name) pair with its first and last month and row count."""
    rows = delays.filter(
        F.col("carrier").isNotNull() & F.col("carrier_name").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull()
    )
    key = month_key()
    return rows.groupBy("carrier", "carrier_name").agg(
        F.min(key).alias("first_month"), F.max(key).alias("last_month"), F.count(F.lit(1)).alias("rows")
    )


def _grain_rows(delays: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in DELAY_GRAIN:
        cond = cond & F.col(c).isNotNull()
    return delays.filter(cond)


def delay_restatements(delays: DataFrame) -> DataFrame:
    """Grains delivered in two or more distinct files, with first and last delivery time.

    Two-level aggregate: first per (grain, file), which collapses repeats in
    each task, then per grain.
    """
    per_file = _grain_rows(delays).groupBy(*DELAY_GRAIN, "source_file").agg(
        F.min("loaded_at").alias("_first"), F.max("loaded_at").alias("_last")
    )
    per_grain = per_file.groupBy(*DELAY_GRAIN).agg(
        F.count(F.lit(1)).alias("files"),
        F.min("_first").alias("first_loaded_at"),
        F.max("_last").alias("last_loaded_at"),
    )
    return per_grain.filter(F.col("files") > 1)


# Order in which ties on loaded_at are broken: the measures in file order, then the names and the file.
LATEST_TIEBREAK = MEASURES + ["carrier_name", "airport_name", "source_file"]


def delay_latest_version(delays: DataFrame) -> DataFrame:
    """Per grain the row with the latest ``loaded_at``, all 23 columns unchanged.

    Ties go to the greater measures in file order (NULL lowest, NaN above
    every number), then the greater names and file; exact repeats collapse.
    Computed as the ``max`` of one struct per grain, which is aggregated
    partially before the shuffle, so a grain with many versions is reduced in
    every task rather than gathered in one.
    """
    order = ["loaded_at"] + LATEST_TIEBREAK
    best = _grain_rows(delays).groupBy(*DELAY_GRAIN).agg(F.max(F.struct(*[F.col(c) for c in order])).alias("_best"))
    cols = []
    for c in DELAY_COLUMNS + ["source_file", "loaded_at"]:
        cols.append(F.col(c) if c in DELAY_GRAIN else F.col(f"_best.{c}").alias(c))
    return best.select(*cols)


def feed_snapshot_changes(airlines: DataFrame) -> DataFrame:
    """Airlines added, removed or renamed between consecutive fetches of the airline feed.

    A fetch is a distinct ``fetched_at``; the name of an ICAO code in a fetch is
    its greatest non-NULL name. Each fetch's snapshot is shifted to the next
    fetch and full-outer-joined with that fetch's snapshot on (fetch, icao).
    Only the list of fetch times (one row per fetch) is ordered in one
    partition.
    """
    rows = airlines.filter(F.col("icao").isNotNull())
    snap = rows.groupBy("fetched_at", "icao").agg(F.max("name").alias("name"))
    fetches = airlines.select("fetched_at").distinct()
    nxt = fetches.select("fetched_at", F.lead("fetched_at").over(Window.orderBy("fetched_at")).alias("next_fetch"))
    first_fetch = fetches.agg(F.min("fetched_at").alias("first_fetch"))
    old = snap.join(nxt, "fetched_at").filter(F.col("next_fetch").isNotNull()).select(
        F.col("next_fetch").alias("fetched_at"), "icao", F.col("name").alias("old_name"), F.lit(True).alias("_in_old")
    )
    new = snap.join(F.broadcast(first_fetch), F.col("fetched_at") > F.col("first_fetch")).select(
        "fetched_at", "icao", F.col("name").alias("new_name"), F.lit(True).alias("_in_new")
    )
    both = old.join(new, ["fetched_at", "icao"], "full_outer")
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(~F.col("old_name").eqNullSafe(F.col("new_name")), F.lit("renamed"))
    )
    return both.select("fetched_at", "icao", change.alias("change"), "old_name", "new_name").filter(
        F.col("change").isNotNull()
    )


def _month_before(month: F.Column) -> F.Column:
    """The month before a ``YYYYMM`` key."""
    return F.when(month % 100 == 1, month - 89).otherwise(month - 1)


def dimension_name_history(delays: DataFrame) -> DataFrame:
    """Dated versions of the names that carrier and airport codes reported under.

    Per (code, reporting month) the name of the latest-loaded row counts (ties:
    greatest name), found with a partial aggregate; blank names are ignored. A
    new version starts when the name changes by more than case, padding or
    Unicode form, and shows the spelling of its last month. It is in force
    until the month before the next version, so months without rows have a
    name too. The window holds one row per month of one code. Columns:
    ``dimension, code, name, valid_from, valid_to, months, is_current``;
    ``months`` counts the months with rows.
    """
    part = lambda kind: F.struct(F.lit(kind).alias("dimension"), F.col(kind).alias("code"), F.col(f"{kind}_name").alias("name"))
    rows = delays.filter(F.col("year").between(1000, 9999) & F.col("month").between(1, 12))
    rows = rows.select(F.explode(F.array(part("carrier"), part("airport"))).alias("_d"), month_key().alias("month"), "loaded_at").select("_d.*", "month", "loaded_at")
    rows = rows.filter(F.col("code").isNotNull() & (F.trim("name") != ""))
    monthly = rows.groupBy("dimension", "code", "month").agg(F.max(F.struct("loaded_at", "name")).alias("_best")).select("dimension", "code", "month", "_best.name")
    order = Window.partitionBy("dimension", "code").orderBy("month")
    plain = lambda name: F.collate(F.trim(name), "UNICODE_CI")
    changed = F.coalesce(plain(F.col("name")) != plain(F.lag("name").over(order)), F.lit(True))
    runs = monthly.withColumn("_changed", changed).withColumn("_version", F.sum(F.col("_changed").cast("int")).over(order))
    versions = runs.groupBy("dimension", "code", "_version").agg(
        F.max_by("name", "month").alias("name"), F.min("month").alias("valid_from"), F.max("month").alias("_last"), F.count(F.lit(1)).alias("months")
    )
    following = F.lead("valid_from").over(Window.partitionBy("dimension", "code").orderBy("_version"))
    return versions.withColumn("_next", following).select(
        "dimension", "code", "name", "valid_from", F.coalesce(_month_before(F.col("_next")), "_last").alias("valid_to"), "months",
        F.col("_next").isNull().alias("is_current"),
    )


def airline_snapshot_history(parsed: DataFrame) -> DataFrame:
    """Per ICAO code, every name, code and country with the first and last snapshot version that held it.

    ``parsed`` is the result of a snapshot scan. Records that could not be
    parsed or have no ICAO code are left out. A value that vanishes and returns
    keeps one row; ``''`` is a value, an absent key is not.
    """
    records = parsed.filter("corrupt_record IS NULL AND ICAO IS NOT NULL")
    values = F.array(*[F.struct(F.lit(c.lower()).alias("field"), F.col(c).alias("value")) for c in ("Name", "Code", "Country")])
    held = records.select("version", F.col("ICAO").alias("icao"), F.inline(values)).filter("value IS NOT NULL")
    return held.groupBy("icao", "field", "value").agg(F.min("version").alias("first_version"), F.max("version").alias("last_version"))

"""Loading monthly delay files into the warehouse star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerostar.functions.expressions import month_key
from aerostar.operators import cleaning, loading, quality, star
from aerostar.plans.feeds import dimension_violations, materialize
from aerostar.plans.warehouse import Warehouse
from aerostar.schemas import FACT_SCHEMA, MEASURES, MONTH_RANGE, YEAR_RANGE
from aerostar.sinks import lake


def delay_batch_violations(
    carriers: DataFrame, airports: DataFrame, months: DataFrame, carrier_dim: DataFrame, airport_dim: DataFrame,
    check_names: bool = True,
) -> DataFrame:
    """All checks of a delay batch's dimension rows: ``check, table_name, value, rows``.

    ``carriers`` and ``airports`` are the batch's (code, name) pairs and
    ``months`` its distinct (year, month). With ``check_names`` false the
    uniqueness of names across codes is not checked.
    """
    bad_months = quality.range_violations(months).groupBy(month_key().alias("id")).agg(F.count(F.lit(1)).alias("rows"))
    rng = bad_months.select(
        F.lit("range").alias("check"), F.lit("time_dim").alias("table_name"), F.col("id").cast("string").alias("value"), "rows"
    )
    checks = dimension_violations(carriers, carrier_dim, "carrier_code", "carrier_name", "carrier_dim").unionByName(
        dimension_violations(airports, airport_dim, "airport_code", "airport_name", "airport_dim")
    )
    if not check_names:
        checks = checks.filter(F.col("check") != "unique")
    return checks.unionByName(rng)


def delays_to_warehouse(warehouse: Warehouse, delays: DataFrame, latest_names: bool = False, check_names: bool = True) -> DataFrame:
    """Load one delay file into the star schema, all or nothing.

    The batch is cleaned (21 columns, no NULL or NaN) and materialized once.
    Key, name and range checks run before anything is written; if any finds
    a violation the violations are returned and nothing is written. Otherwise
    the carrier, airport and time dimensions are upserted, then every batch
    row is appended as a fact with a fresh id, and the (empty) violations are
    returned. A rerun appends the facts again.

    By default a code delivered with two names is a violation. With
    ``latest_names`` each code takes the name of its latest-loaded row
    instead (ties to the greatest name); with ``check_names`` false a name
    shared by several codes is accepted.
    """
    for t in ("carrier_dim", "airport_dim", "time_dim", "ot_delay_fact"):
        warehouse.ensure(t)
    clean = materialize(cleaning.clean_delays_keep(delays, ["loaded_at"]))
    if latest_names:
        carriers = loading.latest_name_per_code(clean, "carrier", "carrier_name")
        airports = loading.latest_name_per_code(clean, "airport", "airport_name")
    else:
        carriers = star.carrier_pairs(clean)
        airports = star.airport_pairs(clean)
    carriers = carriers.select(F.col("carrier").alias("carrier_code"), "carrier_name")
    airports = airports.select(F.col("airport").alias("airport_code"), "airport_name")
    months = star.batch_months(clean)
    violations = materialize(
        delay_batch_violations(
            carriers, airports, months.select("year", "month"), warehouse.read("carrier_dim"), warehouse.read("airport_dim"),
            check_names,
        )
    )
    if not violations.isEmpty():
        return violations
    with warehouse.all_or_nothing():
        warehouse.replace("carrier_dim", loading.replace_codes(warehouse.read("carrier_dim"), carriers, "carrier_code"))
        warehouse.replace("airport_dim", loading.replace_codes(warehouse.read("airport_dim"), airports, "airport_code"))
        warehouse.upsert("time_dim", months)
        warehouse.append_facts(star.fact_batch(clean))
    return violations


def in_range_months(df: DataFrame) -> DataFrame:
    """Rows whose year lies in 1000..9999 and month in 1..12."""
    return df.filter(_month_in_range())


def _month_in_range() -> F.Column:
    return F.col("year").between(*YEAR_RANGE) & F.col("month").between(*MONTH_RANGE)


def file_key() -> F.Column:
    """What the rows of a delivered file are stored under; a folder named after the file would lose an empty name."""
    return F.xxhash64("source_file").alias("file_key")


def quarantine(clean: DataFrame, path: str) -> None:
    """Store the complete rows with an out-of-range month, by delivered file.

    A file's rows replace those stored for it before, so a rerun changes nothing.
    """
    lake.overwrite_partitions(clean.filter(~_month_in_range()).select("*", file_key()), path, ["file_key"])


def reconcile_deliveries(spark: SparkSession, delays: DataFrame, root: str) -> DataFrame:
    """Load every delivered file below ``root`` and account for each of its rows.

    Per ``source_file``: rows received, dropped as incomplete, stored in
    quarantine for their month, and loaded as facts; the last two are counted
    in the written tables. Nothing is merged, so repeats count.
    """
    clean = materialize(cleaning.clean_delays_keep(delays, ["source_file", "loaded_at"]))
    quarantine(clean, f"{root}/quarantine")
    star.fact_batch(in_range_months(clean), ["source_file"]).write.parquet(f"{root}/facts")
    rows = lambda df, name: df.groupBy("source_file").agg(F.count(F.lit(1)).alias(name))
    stored = rows(spark.read.schema(clean.schema).parquet(f"{root}/quarantine"), "rows_quarantined")
    joined = rows(delays, "rows_received").join(rows(clean, "_complete"), "source_file", "left").join(stored, "source_file", "left")
    joined = joined.join(rows(spark.read.parquet(f"{root}/facts"), "facts_loaded"), "source_file", "left").fillna(0)
    return joined.select("source_file", "rows_received", (F.col("rows_received") - F.col("_complete")).alias("rows_dropped"), "rows_quarantined", "facts_loaded")


def latest_per_grain(clean: DataFrame) -> DataFrame:
    """Per (time_id, carrier, airport) the row with the latest ``loaded_at``; ties to the greater measures.

    A partially aggregated ``max`` of a struct, so a grain's versions are
    reduced in every task before the shuffle.
    """
    best = clean.groupBy(month_key().alias("time_id"), F.col("carrier").alias("carrier_code"), F.col("airport").alias("airport_code")).agg(
        F.max(F.struct("loaded_at", *MEASURES)).alias("_b")
    )
    return best.select("time_id", "carrier_code", "airport_code", *[F.col(f"_b.{m}").cast("float").alias(m) for m in MEASURES])


GRAIN = ["time_id", "carrier_code", "airport_code"]


def merge_facts(target: DataFrame, batch: DataFrame) -> DataFrame:
    """``target`` merged with a batch of facts (one row per grain, no ids), in one full outer join.

    Facts whose grain is in the batch take the batch's measures and keep their
    ids (every repeat of a grain is updated); other facts are unchanged. Batch
    grains that the target lacks are new rows with a NULL id. NULL grain parts
    never match.
    """
    hits = batch.select(*GRAIN, F.struct(*MEASURES).alias("_batch"))
    joined = target.join(hits, GRAIN, "full_outer")
    hit = F.col("_batch").isNotNull()
    return joined.select("id", *GRAIN, *[F.when(hit, F.col(f"_batch.{m}")).otherwise(F.col(m)).alias(m) for m in MEASURES])


def delays_merge_load(warehouse: Warehouse, delays: DataFrame) -> DataFrame:
    """Rerunnable load: merge a delay batch into the star, updating known facts in place and keeping their ids.

    Rows with out-of-range months are stored in the warehouse's
    ``delay_quarantine`` folder and not loaded. Dimensions
    take the latest-loaded name of each code; facts of a known grain take the
    batch's latest measures; new grains get fresh ids after the largest id.
    The fact table is partitioned by month: only the months the batch holds
    are read, merged and written anew, so the cost follows the batch, not the
    table. Dimensions and facts change together or, if the load fails, not at
    all. A second run changes nothing. Returns the fact table after the merge.
    """
    for t in ("carrier_dim", "airport_dim", "time_dim", "ot_delay_fact"):
        warehouse.ensure(t)
    complete = materialize(cleaning.clean_delays_keep(delays, ["loaded_at", "source_file"]))
    quarantine(complete, warehouse.path("delay_quarantine"))
    clean = in_range_months(complete)
    carriers = loading.latest_name_per_code(clean, "carrier", "carrier_name").select(F.col("carrier").alias("carrier_code"), "carrier_name")
    airports = loading.latest_name_per_code(clean, "airport", "airport_name").select(F.col("airport").alias("airport_code"), "airport_name")
    batch = materialize(latest_per_grain(clean))
    # One value per reporting month in the batch: a short list that prunes the fact partitions read.
    months = [r["time_id"] for r in batch.select("time_id").distinct().collect()]
    with warehouse.all_or_nothing():
        warehouse.upsert("carrier_dim", carriers)
        warehouse.upsert("airport_dim", airports)
        warehouse.upsert("time_dim", star.months_by_id(clean))
        if months:
            facts = warehouse.read("ot_delay_fact")
            merged = materialize(merge_facts(facts.filter(F.col("time_id").isin(months)), batch))
            new = loading.assign_ids(merged.filter("id IS NULL"), loading.max_id(facts), materialize=False)
            warehouse.overwrite_partitions("ot_delay_fact", merged.filter("id IS NOT NULL").unionByName(new), months)
    return warehouse.read("ot_delay_fact")


def _resume_schema() -> T.StructType:
    return T.StructType([T.StructField("source_file", T.StringType())] + [f for f in FACT_SCHEMA.fields if f.name != "id"])


LEDGER_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("finished_at", T.TimestampType())]
)


def finished_files(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Files recorded as completely written."""
    if not lake.path_exists(spark, ledger_path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def pending_files(delays: DataFrame, done: DataFrame) -> list[tuple[str, int]]:
    """Delivered files not yet finished with their row counts, in order of their earliest ``loaded_at``.

    Returns one (name, rows) pair per delivered file, never rows of data.
    """
    firsts = delays.groupBy("source_file").agg(F.min("loaded_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    todo = firsts.join(done.select("source_file"), "source_file", "left_anti")
    return [(r["source_file"], int(r["_rows"])) for r in todo.orderBy("_first", "source_file").collect()]


def file_batches(files: list[tuple[str, int]], max_rows: int | None = None, max_files: int | None = None) -> list[list[str]]:
    """Split the ordered files into consecutive batches of at most ``max_rows`` rows and ``max_files`` files
    (a single larger file forms a batch of its own); without limits all files form one batch."""
    max_rows, max_files = max_rows or float("inf"), max_files or float("inf")
    batches, current, rows = [], [], 0
    for name, n in files:
        if current and (rows + n > max_rows or len(current) >= max_files):
            batches.append(current)
            current, rows = [], 0
        current.append(name)
        rows += n
    if current:
        batches.append(current)
    return batches


def delays_resume_load(
    spark: SparkSession,
    delays: DataFrame,
    out_path: str,
    ledger_path: str,
    max_rows_per_batch: int | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each delivered file's cleaned fact rows to ``out_path`` exactly once, resuming after a stop.

    The fact folder is partitioned by a hash of ``source_file``. Files are taken in
    order of their earliest ``loaded_at``. All pending files are loaded in one
    pass over the table unless ``max_rows_per_batch`` or ``files_per_batch``
    asks for smaller batches, which lose less work when stopped but read the
    table once each. Each batch is written with dynamic
    partition overwrite, which replaces a file's partition as a whole, and
    only then are its files recorded in the ledger at ``ledger_path``. A
    restart skips recorded files and rewrites any file whose rows were partly
    written before the stop. A run with no new files writes nothing. Returns
    the fact folder's rows.
    """
    done = finished_files(spark, ledger_path)
    todo = pending_files(delays, done)
    clean = cleaning.clean_delays_keep(delays, ["source_file"])
    for chunk in file_batches(todo, max_rows_per_batch, files_per_batch):
        rows = star.fact_batch(clean.filter(F.col("source_file").isin(chunk)), ["source_file"])
        lake.overwrite_partitions(rows.select("*", file_key()).hint("rebalance", "file_key"), out_path, ["file_key"])
        marks = spark.createDataFrame([(f,) for f in chunk], "source_file string").withColumn(
            "finished_at", F.current_timestamp()
        )
        marks.write.mode("append").parquet(ledger_path)
    return read_resumed(spark, out_path)


def read_resumed(spark: SparkSession, out_path: str) -> DataFrame:
    """The fact folder written by :func:`delays_resume_load`."""
    schema = _resume_schema()
    if not lake.path_exists(spark, out_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out_path).select(*schema.names)

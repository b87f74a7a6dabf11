"""Feed jobs: land stored responses, publish the landed feeds and refresh dimensions from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.operators import cleaning, loading, quality
from aerostar.plans.warehouse import Warehouse
from aerostar.session import materialize as write_and_read
from aerostar.sinks import lake as lake_sink
from aerostar.sources import feeds as feed_sources
from aerostar.sources.lake import parquet_scan

def feed_airport_pairs(airports: DataFrame) -> DataFrame:
    """Distinct (airport_code, airport_name) of feed airports with a non-NULL IATA code, values as given."""
    renamed = cleaning.rename_columns(airports.select("iata", "name"), {"iata": "airport_code", "name": "airport_name"})
    return cleaning.filter_not_null(renamed, "airport_code").distinct()


def feed_carrier_pairs(airlines: DataFrame) -> DataFrame:
    """Distinct (carrier_code, carrier_name) of feed airlines with a non-NULL ICAO code, values as given."""
    renamed = cleaning.rename_columns(airlines.select("icao", "name"), {"icao": "carrier_code", "name": "carrier_name"})
    return cleaning.filter_not_null(renamed, "carrier_code").distinct()


def dimension_violations(batch_pairs: DataFrame, current: DataFrame, code: str, name: str, table_name: str) -> DataFrame:
    """Checks of one dimension batch before a load: ``check, table_name, value, rows``.

    ``primary_key``: a batch code with two or more names. ``unique``: in the
    current dimension with each batch code's rows replaced by its batch pairs,
    a non-NULL name held by two or more codes.
    """
    pairs = batch_pairs.select(code, name).distinct()
    pk = quality.key_violations(pairs, code, table_name).select(
        F.lit("primary_key").alias("check"), "table_name", F.col("code").alias("value"), "rows"
    )
    replaced = loading.replace_codes(current.select(code, name), pairs, code)
    uq = quality.name_violations(replaced, code, name, table_name).select(
        F.lit("unique").alias("check"), "table_name", F.col("name").alias("value"), F.col("codes").alias("rows")
    )
    return pk.unionByName(uq)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage."""
    return write_and_read(df)


def lake_to_dimensions(warehouse: Warehouse, airports: DataFrame | None, airlines: DataFrame | None) -> DataFrame:
    """Refresh airport_dim and carrier_dim from the landed feeds, all or nothing.

    Either feed may be ``None`` (absent). The checks run first over both
    batches; their violations are returned and, if there are any, nothing is
    written. Otherwise each dimension is replaced by its upserted version.
    """
    spark = warehouse.spark
    parts = []
    batches = {}
    if airports is not None:
        warehouse.ensure("airport_dim")
        batch = feed_airport_pairs(airports)
        batches["airport_dim"] = (batch, "airport_code")
        parts.append(dimension_violations(batch, warehouse.read("airport_dim"), "airport_code", "airport_name", "airport_dim"))
    if airlines is not None:
        warehouse.ensure("carrier_dim")
        batch = feed_carrier_pairs(airlines)
        batches["carrier_dim"] = (batch, "carrier_code")
        parts.append(dimension_violations(batch, warehouse.read("carrier_dim"), "carrier_code", "carrier_name", "carrier_dim"))
    if not parts:
        return spark.createDataFrame([], "check string, table_name string, value string, rows bigint")
    violations = parts[0]
    for p in parts[1:]:
        violations = violations.unionByName(p)
    violations = materialize(violations)
    if violations.isEmpty():
        with warehouse.all_or_nothing():
            for table, (batch, key) in batches.items():
                warehouse.replace(table, loading.replace_codes(warehouse.read(table), batch, key))
    return violations


STAGING_COLUMNS = ["name", "iata", "icao", "code", "lat", "lon", "country", "alt", "fetched_at"]


def lake_to_staging(warehouse: Warehouse, airports: DataFrame | None, airlines: DataFrame | None) -> DataFrame:
    """Append the landed feeds, every column as a string, to the published ``airports`` and ``airlines`` tables.

    Either input may be ``None``; with neither nothing is written. Returns the
    rows this run appended as one labelled frame (``table_name`` and the union
    of both tables' columns, NULL where a table lacks one).
    """
    spark = warehouse.spark
    out = None
    for table, df in (("airports", airports), ("airlines", airlines)):
        if df is None:
            continue
        batch = materialize(cleaning.cast_all_string(df))
        warehouse.append(table, batch)
        labelled = batch.select(
            F.lit(table).alias("table_name"),
            *[(F.col(c) if c in batch.columns else F.lit(None).cast("string")).alias(c) for c in STAGING_COLUMNS],
        )
        out = labelled if out is None else out.unionByName(labelled)
    if out is None:
        schema = "table_name string, " + ", ".join(f"{c} string" for c in STAGING_COLUMNS)
        return spark.createDataFrame([], schema)
    return out


def feeds_to_lake(
    spark: SparkSession, responses: DataFrame, lake_path: str, partition_by: tuple[str, ...] = ("feed", "response_id")
) -> DataFrame:
    """Land each successful airport and airline response in the lake, in long form, and return the landed rows.

    By default rows are written partitioned by feed and response, one landed
    object per response; a rerun replaces only the responses it lands again,
    and failed, empty or unparseable responses write nothing, leaving earlier
    output as it was. With very many small responses, ``partition_by=("feed",)``
    keeps the folder count low (a rerun then replaces a whole feed's rows).
    """
    landed = feed_sources.landed_fields(responses)
    (
        landed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(lake_path)
    )
    return read_landed(spark, lake_path)


def read_landed(spark: SparkSession, lake_path: str) -> DataFrame:
    """Landed feed rows: ``feed, response_id, pos, field, value``."""
    df = spark.read.schema(feed_sources.LANDED_FIELDS_SCHEMA).parquet(lake_path)
    return df.select("feed", "response_id", "pos", "field", "value")


def read_optional_feeds(spark: SparkSession, airports_path: str, airlines_path: str) -> tuple[DataFrame | None, DataFrame | None]:
    """Both landed feeds, each ``None`` when its path does not exist."""
    return parquet_scan(spark, airports_path, optional=True), parquet_scan(spark, airlines_path, optional=True)


def flatten_filter_save(
    spark: SparkSession, responses: DataFrame, lake_root: str, feed: str, record_path: str | None, column: str, value
) -> DataFrame:
    """Flatten a feed, land it in the lake, read it back, keep rows whose ``column`` equals ``value`` and save them.

    The flattened rows are exported as Parquet to ``<lake_root>/flattened``,
    read back as a lake object, filtered exactly (NULL never matches) and
    written to ``<lake_root>/filtered``, which is returned read back.
    """
    flat = feed_sources.json_flatten(responses, feed, record_path)
    lake_sink.lake_export(spark, flat, f"{lake_root}/flattened", "parquet")
    landed = parquet_scan(spark, f"{lake_root}/flattened")
    kept = cleaning.filter_equals(landed, column, value)
    return lake_sink.parquet_overwrite(spark, kept, f"{lake_root}/filtered")

"""Writing lake objects and tables.

Replacing a table is done by writing the new version next to it and then
swapping folders, so the old contents stay readable until the new ones are
complete, a table can be rebuilt from its own rows, and a failed write never
leaves the path empty. Should the job stop between the two renames of the
swap, :func:`finish_replacement` completes it; the library's readers and
writers call it where a path is missing. The swapped-out version is kept under
``_replaced/`` beside the table for the operator's retention policy to clear.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXPORT_FORMATS = ("parquet", "csv")
_TOKEN = 12

# CSV options that keep every value intact on a round trip: quotes are
# doubled, NULL is written as a marker distinct from '', line breaks are
# allowed inside quoted fields and no padding is trimmed.
CSV_NULL_MARKER = "\\N"
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": CSV_NULL_MARKER,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": CSV_NULL_MARKER,
    "emptyValue": "",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def protect_null_marker(df: DataFrame) -> DataFrame:
    """Add a backslash to text values that read like the NULL marker, so that CSV keeps them apart from NULL."""
    c = lambda f: F.col(f"`{f.name}`")
    mark = lambda f: F.when(c(f).rlike(r"^\\+N\z"), F.concat(F.lit("\\"), c(f))).otherwise(c(f)).alias(f.name)
    return df.select(*(mark(f) if isinstance(f.dataType, T.StringType) else c(f) for f in df.schema.fields))


def restore_null_marker(df: DataFrame) -> DataFrame:
    """Undo :func:`protect_null_marker` after reading."""
    c = lambda f: F.col(f"`{f.name}`")
    mark = lambda f: F.when(c(f).rlike(r"^\\\\+N\z"), F.substring(c(f), 2, 2147483647)).otherwise(c(f)).alias(f.name)
    return df.select(*(mark(f) if isinstance(f.dataType, T.StringType) else c(f) for f in df.schema.fields))


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as its object."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = filesystem(spark, path)
    return bool(fs.exists(hpath)) or finish_replacement(spark, path)


def finish_replacement(spark: SparkSession, path: str) -> bool:
    """Put the new version in place if a stopped job has left ``path`` missing; true if it did.

    An old version is moved aside only once the new one is complete, so where
    both of one replacement are found, the new one only has to be renamed.
    """
    fs, target = filesystem(spark, path)
    parent, name = _parent_and_name(path)
    tokens = []
    for folder in ("_staging", "_replaced"):
        _, place = filesystem(spark, f"{parent}/{folder}")
        names = [f.getPath().getName() for f in fs.listStatus(place)] if fs.exists(place) else []
        tokens.append({n[len(name) + 1 :] for n in names if n.startswith(f"{name}-") and len(n) == len(name) + 1 + _TOKEN})
    stopped = tokens[0] & tokens[1]
    return bool(stopped) and bool(fs.rename(filesystem(spark, f"{parent}/_staging/{name}-{stopped.pop()}")[1], target))


def _parent_and_name(path: str) -> tuple[str, str]:
    path = path.rstrip("/")
    parent, _, name = path.rpartition("/")
    return parent or ".", name


def replace_path(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    options: dict | None = None,
    partition_by: list[str] | None = None,
) -> None:
    """Replace the contents of ``path`` with ``df``, never leaving it empty on failure.

    1. ``df`` is written completely to a staging folder beside ``path``.
    2. The current folder, if any, is renamed into ``_replaced/``.
    3. The staging folder is renamed to ``path``; if that fails the old
       version is renamed back.
    """
    parent, name = _parent_and_name(path)
    token = uuid.uuid4().hex[:_TOKEN]
    staging = f"{parent}/_staging/{name}-{token}"
    writer = df.write.format(fmt).options(**(options or {})).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(staging)
    fs, target = filesystem(spark, path)
    jvm = spark.sparkContext._jvm
    staged = jvm.org.apache.hadoop.fs.Path(staging)
    backup = None
    if path_exists(spark, path):
        backup = jvm.org.apache.hadoop.fs.Path(f"{parent}/_replaced/{name}-{token}")
        fs.mkdirs(backup.getParent())
        if not fs.rename(target, backup):
            raise OSError(f"could not move {path} aside; the new version stays at {staging}")
    else:
        fs.mkdirs(target.getParent())
    if not fs.rename(staged, target):
        if backup is not None:
            fs.rename(backup, target)
        raise OSError(f"could not publish {staging} to {path}")


def parquet_overwrite(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace a lake object with ``df``'s rows as Parquet and return the object read back."""
    replace_path(spark, df, path, "parquet")
    return spark.read.parquet(path)


def lake_export(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to the lake as Parquet (default) or CSV with a header, replacing ``path``.

    Any other format raises ``ValueError`` before anything is written.
    """
    fmt = (fmt or "").lower()
    if fmt not in EXPORT_FORMATS:
        raise ValueError(f"unsupported export format {fmt!r}; use one of {EXPORT_FORMATS}")
    if fmt == "csv":
        replace_path(spark, protect_null_marker(df), path, fmt, CSV_WRITE_OPTIONS)
    else:
        replace_path(spark, df, path, fmt)


def read_export(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read back an export written by :func:`lake_export`."""
    if fmt == "csv":
        return restore_null_marker(spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path))
    return spark.read.schema(schema).parquet(path)


def append_path(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the Parquet table at ``path``, creating it when absent. No deduplication."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` holds rows for; other partitions stay.

    ``df`` must not be computed from the partitions it replaces unless it was
    materialized first.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def create_if_absent(spark: SparkSession, path: str, schema, partition_by: list[str] | None = None) -> None:
    """Create an empty Parquet table with ``schema`` at ``path`` unless one exists."""
    if not path_exists(spark, path):
        writer = spark.createDataFrame([], schema).write.mode("ignore")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created earlier in the same run (staging tables only)."""
    fs, hpath = filesystem(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)

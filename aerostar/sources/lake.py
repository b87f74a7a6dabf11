"""Reading lake objects and warehouse tables stored as Parquet."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from aerostar.sinks.lake import finish_replacement


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of one Parquet object per table."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def _is_missing_path(err: AnalysisException) -> bool:
    condition = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    code = condition() if condition else None
    return code == "PATH_NOT_FOUND" or (code is None and "Path does not exist" in str(err))


def parquet_scan(spark: SparkSession, path: str, optional: bool = False) -> DataFrame | None:
    """Read one lake object.

    A path that does not exist is an error, unless ``optional`` is true, in
    which case ``None`` is returned and the caller skips that input. Every
    other failure, such as an unreadable file, raises in both cases. A path
    that a stopped job was about to replace gets its new version.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if _is_missing_path(err):
            if finish_replacement(spark, path):
                return spark.read.parquet(path)
            if optional:
                return None
        raise

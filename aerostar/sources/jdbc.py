"""Reading warehouse tables from a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """Read a whole table, in parallel partitions when a numeric partition column is given.

    The bounds only decide how the id range is split into ``num_partitions``
    strides; the first and last strides are open-ended, so rows outside the
    bounds are still read, each exactly once.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None or not num_partitions:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b", properties=props
        ).first()
        lower_bound = int(bounds["lo"] or 0) if lower_bound is None else lower_bound
        upper_bound = int(bounds["hi"] or 0) + 1 if upper_bound is None else upper_bound
        num_partitions = num_partitions or spark.sparkContext.defaultParallelism
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )

"""Writing marts and staging batches to a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def jdbc_overwrite(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10000) -> None:
    """Replace all rows of an existing table, keeping its declared definition.

    ``truncate`` makes Spark empty the table instead of dropping and
    recreating it, so column types and constraints declared by the database
    stay as they were. Rows are written by each partition in batches.
    """
    props = dict(properties or {})
    props.setdefault("truncate", "true")
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode="overwrite", properties=props)


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10000) -> None:
    """Append rows to an existing table, columns matched by name."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode="append", properties=props)

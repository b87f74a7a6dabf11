"""Dimension upserts and fact id assignment, written as DataFrame plans.

Parquet tables in Spark have no ``MERGE`` or identity column, so a merge is an
anti join plus a union, and fresh ids come from per-partition offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostar.session import materialize as write_and_read


def latest_name_per_code(rows: DataFrame, code: str, name: str, order: str = "loaded_at") -> DataFrame:
    """One row per code with the name of its latest row by ``order``; ties go to the greatest name.

    Written as a ``max`` of a struct, which Spark aggregates partially in each
    task before the shuffle, so a code holding a large share of the rows sends
    one row per task, not all of its rows, to one reducer.
    """
    best = rows.groupBy(code).agg(F.max(F.struct(F.col(order), F.col(name))).alias("_best"))
    return best.select(F.col(code), F.col(f"_best.{name}").alias(name))


def upsert(target: DataFrame, batch: DataFrame, key: str | list[str]) -> DataFrame:
    """Merge ``batch`` into ``target`` on ``key``: batch rows replace target rows with the same key.

    New keys are inserted and the batch value wins even when it is NULL or ''.
    Target rows whose key the batch lacks are kept unchanged. Idempotent.
    """
    keys = [key] if isinstance(key, str) else list(key)
    batch = batch.select(*target.columns)
    kept = target.join(batch.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(batch)


def replace_codes(target: DataFrame, batch_pairs: DataFrame, code: str) -> DataFrame:
    """``target`` with every row of a batch code replaced by that code's batch rows (several names stay several rows)."""
    batch_pairs = batch_pairs.select(*target.columns)
    kept = target.join(batch_pairs.select(code).distinct(), code, "left_anti")
    return kept.unionByName(batch_pairs)


def max_id(table: DataFrame, column: str = "id") -> int:
    """The largest id of a table, 0 when it is empty (a one-row aggregate)."""
    value = table.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(batch: DataFrame, start_after: int, column: str = "id", materialize: bool = True) -> DataFrame:
    """Number the rows of ``batch`` ``start_after + 1`` .. ``start_after + n``, each id once.

    Distributed: each row's position inside its partition comes from
    ``monotonically_increasing_id`` and each partition's offset from a tiny
    per-partition count (one row per partition, so broadcasting it is bounded
    by the partition count, not the data). No global sort or single-partition
    window is involved. The batch is first written to the shared checkpoint
    folder and read back, so that a recomputed task after an executor loss
    sees the same rows in the same order and gives them the same ids.
    """
    if materialize:
        batch = write_and_read(batch, "numbered")
    low_bits = (1 << 33) - 1
    positioned = batch.withColumn("_mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright(F.col("_mid"), 33).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit(low_bits)).alias("_idx"),
    )
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = positioned.join(F.broadcast(offsets), "_part")
    new_id = (F.lit(start_after).cast("long") + F.col("_offset") + F.col("_idx") + F.lit(1)).alias(column)
    return numbered.select(new_id, *[F.col(f"`{c}`") for c in batch.columns if c != column])

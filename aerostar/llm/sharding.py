"""Shards of nearly equal bytes, cut at sampled splitters.

Documents are ordered by a place: the hash of their text, refined by the hash
of their id. Copies of a text thus lie side by side, while a text with very
many copies still covers a range that can be divided. Keys drawn in proportion
to document sizes give the boundaries of ranges with about equal bytes; ranges
that turn out overfull are divided again. Exact sums per range then show where
each shard has to end. Only places and sizes are sampled, summed and searched;
the texts themselves move once, to the task that writes their range.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostar.session import materialize

#: The bytes that one task sorts and writes, and the keys drawn for each such range.
RANGE_BYTES, KEYS_PER_RANGE = 256 << 20, 64
#: Copies of a text stay in one shard if they fill no more than this part of it.
COPIES_TOGETHER = 0.005
_COPY_BITS = 24
_LAST = np.iinfo(np.int64).max


def text_size() -> Column:
    """The UTF-8 bytes of ``text`` and one more, so that empty and NULL texts count too."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def _place() -> Column:
    copies = (1 << _COPY_BITS) - 1
    return F.xxhash64("text").bitwiseAND(F.lit(~copies)).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit(copies)))


def _range_of(splitters: np.ndarray) -> Callable[[str], Column]:
    """The number of the range that a place lies in; each of the sorted ``splitters`` starts a new one."""

    @F.pandas_udf("int")
    def find(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, places.to_numpy(np.int64), side="right").astype(np.int32))

    return find


def _draw(rows: DataFrame, step: float) -> np.ndarray:
    """Places drawn about once every ``step`` bytes, longer documents likelier; the same rows always give the same draw."""
    luck = F.pmod(F.xxhash64("place", F.lit(1)), F.lit(1 << 40)) / (1 << 40)
    return np.sort(rows.filter(luck * step < F.col("size")).select("place").toPandas()["place"].to_numpy(np.int64))


def _sums(rows: DataFrame, splitters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and the rows of each range."""
    found = rows.groupBy(_range_of(splitters)("place").alias("range")).agg(F.sum("size"), F.count("*")).toPandas().to_numpy(np.int64)
    out = np.zeros((2, len(splitters) + 1), np.int64)
    out[:, found[:, 0]] = found[:, 1:].T
    return out[0], out[1]


def _balanced(rows: DataFrame, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Splitters of ranges with about ``share`` bytes each, and the exact bytes of these ranges."""
    splitters = np.unique(_draw(rows, share / KEYS_PER_RANGE)[KEYS_PER_RANGE::KEYS_PER_RANGE])
    sizes, _ = _sums(rows, splitters)
    overfull = np.flatnonzero(sizes > 1.5 * share)
    if len(overfull):
        inside = rows.filter(_range_of(splitters)("place").isin(overfull.tolist()))
        finer = _draw(inside, share / KEYS_PER_RANGE / 4)[2 * KEYS_PER_RANGE :: 2 * KEYS_PER_RANGE]
        splitters = np.unique(np.concatenate([splitters, finer]))
        sizes, _ = _sums(rows, splitters)
    return splitters, sizes


def _starts(rows: DataFrame, splitters: np.ndarray, sizes: np.ndarray, shards: int) -> np.ndarray:
    """The place at which each shard but the first starts.

    A shard ends with the document that brings it nearest to its share of the
    bytes. Only the ranges in which that happens are read row by row.
    """
    before = np.concatenate([[0], np.cumsum(sizes)])
    targets = before[-1] * np.arange(1, shards) / shards
    at = np.clip(np.searchsorted(before, targets, side="right") - 1, 0, len(sizes) - 1)
    parts = rows.withColumn("range", _range_of(splitters)("place")).filter(F.col("range").isin(np.unique(at).tolist()))
    text = F.shiftright("place", _COPY_BITS)
    ordered = parts.select(
        "range", "place", (F.sum("size").over(Window.partitionBy("range").orderBy("place")) - F.col("size") / 2).alias("middle"),
        F.sum("size").over(Window.partitionBy("range", text)).alias("copies"), F.shiftleft(text, _COPY_BITS).alias("first_copy"),
    )
    start = F.when(F.col("copies") <= COPIES_TOGETHER * float(before[-1]) / shards, F.col("first_copy")).otherwise(F.col("place"))
    passed = [(F.col("range") == int(r)) & (F.col("middle") >= float(t - before[r])) for r, t in zip(at, targets, strict=True)]
    found = ordered.agg(*[F.min_by(start, F.when(p, F.col("place"))).alias(f"start_{i}") for i, p in enumerate(passed, 1)]).first()
    following = [int(splitters[r]) if r < len(splitters) else _LAST for r in at]
    return np.maximum.accumulate([f if s is None else s for s, f in zip(found, following, strict=True)]).astype(np.int64)


@dataclass
class ShardPlan:
    """Where documents go: ``ranges`` of places, each within one shard, and the slots that precede each range in it."""

    splitters: np.ndarray
    shard: np.ndarray
    first_slot: np.ndarray


def plan_shards(docs: DataFrame, shards: int) -> ShardPlan:
    """Ranges of documents for ``shards`` shards of nearly equal bytes.

    The driver receives only sampled keys and one sum per range of
    ``RANGE_BYTES``. Without documents all shards are empty.
    """
    rows = materialize(docs.select(_place().alias("place"), text_size().alias("size")), "places")
    total = rows.agg(F.sum("size")).first()[0] or 0
    splitters, sizes = _balanced(rows, max(total / max(8 * shards, total // RANGE_BYTES), 1))
    starts = _starts(rows, splitters, sizes, shards) if shards > 1 else np.zeros(0, np.int64)
    splitters = np.unique(np.concatenate([splitters, starts]))
    _, counts = _sums(rows, splitters)
    lowest = np.concatenate([[np.iinfo(np.int64).min], splitters])
    shard = np.searchsorted(starts, lowest, side="right")
    before = np.cumsum(counts) - counts
    return ShardPlan(splitters, shard, before - before[np.searchsorted(shard, shard)])


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with a ``shard`` (from 0) and a ``slot`` in it (from 0, without gaps).

    The bytes of the shards differ by about the size of a document. Copies of a
    text are in one shard unless they fill more than ``COPIES_TOGETHER`` of it.
    Rows that repeat both id and text have neighbouring slots in any order.
    Columns of the input that are called ``shard`` or ``slot`` are replaced.
    """
    plan = plan_shards(docs, shards)
    ranged = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), _place().alias("place"))
    ranged = ranged.withColumn("range", _range_of(plan.splitters)("place"))
    nth = F.row_number().over(Window.partitionBy("range").orderBy("place")) - 1
    places = docs.sparkSession.createDataFrame(
        pd.DataFrame({"range": np.arange(len(plan.shard)), "shard": plan.shard, "first_slot": plan.first_slot}), "range int, shard int, first_slot long"
    )
    placed = ranged.withColumn("nth", nth).join(F.broadcast(places), "range")
    kept = [F.col(f"doc.`{c}`") for c in docs.columns if c not in ("shard", "slot")]
    return placed.select(*kept, "shard", (F.col("first_slot") + F.col("nth")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int) -> DataFrame:
    """Write ``docs`` in one folder per shard below ``path`` and return them read back."""
    sharded = shard_documents(docs, shards)
    sharded.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)

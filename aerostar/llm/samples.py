"""Bounded training samples, and passes over whole texts that keep the rows' own columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def learnable(key: str = "doc_id") -> F.Column:
    """True for the four fifths of the rows that models may learn from; the rest stay for measuring them."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 != 0


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int) -> pd.DataFrame:
    """Ids, texts and 0/1 labels ``y`` of at most ``per_class`` learnable documents of each class.

    The rows with the smallest hash of their id are taken, so the choice is
    the same on every run. Texts longer than ``max_chars`` are not used as
    examples, which bounds the sample to ``2 * per_class * max_chars``
    characters whatever the corpus; of rows that repeat an id, one text is
    taken. Only the chosen ids are broadcast; the
    corpus is not shuffled.
    """
    usable = labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("y")).filter(F.col("_id").isNotNull() & learnable("_id"))
    sizes = {r["y"]: r["count"] for r in usable.groupBy("y").count().collect()}
    u = F.pmod(F.xxhash64("_id"), F.lit(1 << 40)) / (1 << 40)
    # Twice the wanted share is enough to choose from, however many rows there are.
    likely = [usable.filter((F.col("y") == y) & (u <= 2 * per_class / sizes.get(y, 1))) for y in (0, 1)]
    chosen = [rows.orderBy(u, "_id").limit(per_class) for rows in likely]
    texts = docs.select(F.col("doc_id").alias("_id"), F.coalesce("text", F.lit("")).alias("text"))
    sample = texts.filter(F.length("text") <= max_chars).join(F.broadcast(chosen[0].union(chosen[1])), "_id")
    sample = sample.groupBy("_id", "y").agg(F.min("text").alias("text"))  # however often an id is repeated
    return sample.toPandas().sort_values(["_id", "text"], ignore_index=True).rename(columns={"_id": "doc_id"})


def with_text_columns(
    docs: DataFrame, compute: Callable[[pa.Array], dict[str, object]], outputs: str, keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """The ``keep`` columns of every row and the ``outputs`` that ``compute`` derives from its batch of texts.

    ``outputs`` is a schema string. Runs in Arrow batches with no shuffle.
    """
    kept = docs.select(*keep)
    schema = T.StructType(kept.schema.fields + T.StructType.fromDDL(outputs).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = compute(batch.column(batch.num_columns - 1))
                own = [batch.column(i) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays(own + [v if isinstance(v, pa.Array) else pa.array(v) for v in made.values()], [*keep, *made])

    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(run, schema)


def filter_by_text(docs: DataFrame, verdict: Callable[[pa.Array], object]) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, for whose text ``verdict`` is true."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(verdict(batch.column(at))))

    return docs.mapInArrow(run, docs.schema)

"""Benchmark decontamination: find documents that repeat passages of test items.

Each item's windows of consecutive words are hashed into a small table that
every task holds; documents are scanned window by window against it and each
match is confirmed word for word. Written with DataFrame functions only.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.session import materialize

#: Entries of the table of window openings that spares most positions the full hash.
OPENINGS = 1 << 18
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normalized_words(text: Column) -> Column:
    """The text's words (digits, letters a-z after lower-casing A-Z, and all non-ASCII characters); NULL has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _opening(words: Column, start: Column | int, n: int) -> Column:
    """A small number for the ``n`` words at ``start``."""
    return F.xxhash64(*(F.element_at(words, start + i) for i in range(n))).bitwiseAND(F.lit(OPENINGS - 1))


def _likely_starts(words: Column, windows: DataFrame, n: int) -> Column:
    """Where ``words`` has ``n`` words that may open one of the benchmark ``windows``."""
    openings = bytearray(OPENINGS)
    for r in windows.select(_opening(F.col("window"), F.lit(1), n).alias("at")).distinct().collect():
        openings[r["at"]] = 1
    starts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - (n - 1))).otherwise(F.array().cast("array<int>"))
    return F.filter(starts, lambda i: F.substr(F.lit(openings), _opening(words, i, n) + 1, F.lit(1)) == F.lit(bytearray(b"\1")))


def _runs(words: Column, starts: Column, length: int) -> Column:
    """Start, length, hash and words of the runs of ``length`` words at ``starts``, where so many words are left."""
    run = lambda i: F.slice(words, i, length)
    return F.transform(F.filter(starts, lambda i: i <= F.size(words) - (length - 1)), lambda i: F.struct(i.alias("at"), F.lit(length).alias("length"), F.xxhash64(run(i)).alias("hash"), run(i).alias("run")))


def benchmark_windows(benchmark: DataFrame, width: int = 10) -> DataFrame:
    """One row per distinct window of the items: its hash, words, length and the items that hold it.

    An item of fewer than ``width`` words is one window; an item without words has none.
    """
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), normalized_words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    n = F.least(F.size("words"), F.lit(width))
    starts = F.sequence(F.lit(1), F.size("words") - n + 1)
    rows = words.select("item", n.alias("length"), F.explode(F.transform(starts, lambda i: F.slice("words", i, n))).alias("window"))
    return rows.groupBy(F.xxhash64("window").alias("hash"), "window", "length").agg(F.collect_set("item").alias("items"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10, broadcast_windows: int = 2_000_000) -> DataFrame:
    """Every document with its words, the words inside any benchmark window, and the items found.

    The window table is broadcast while it has at most ``broadcast_windows``
    rows (some 200 MB); a larger one is joined by hash like any other table.
    NULL and empty texts have no words and are clean. Repeated rows each get a
    row. Items without an id mark words as hit but are not listed. Only
    ``doc_id`` and ``text`` are read.
    """
    windows = materialize(benchmark_windows(benchmark, width), "windows")
    lengths = {r["length"]: r["n"] for r in windows.groupBy("length").agg(F.count("*").alias("n")).collect()}
    small = sum(lengths.values()) <= broadcast_windows
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("_row"), normalized_words(F.col("text")).alias("_words"))
    found = []
    # Windows are looked for where their first two words stand; items of a single word are looked for by themselves.
    for n, own in ((1, [x for x in lengths if x == 1]), (2, sorted(x for x in lengths if x > 1))):
        if own:
            starts = f"_starts_{n}"
            rows = rows.withColumn(starts, _likely_starts(F.col("_words"), windows.filter(F.col("length").isin(own)), n))
            found += [_runs(F.col("_words"), F.col(starts), length) for length in own]
    # One empty entry per document keeps clean documents in the result. Entries carry their own words, not the document's.
    none = F.array(F.lit(None).cast("struct<at:int,length:int,hash:bigint,run:array<string>>"))
    scan = rows.select("_row", "doc_id", F.size("_words").alias("_n"), F.concat(none, *found).alias("_found"))
    scan = scan.select("_row", "doc_id", "_n", F.explode("_found").alias("_w"))
    scan = scan.select("_row", "doc_id", "_n", F.when(F.col("_w.at").isNotNull(), F.struct("_w.at", "_w.length")).alias("_hit"), "_w.hash", "_w.run")
    known = windows.select("hash", "window", "items")
    hits = scan.join(F.broadcast(known) if small else known, (scan["hash"] == known["hash"]) & (F.col("run") == F.col("window")), "left")
    found = hits.filter("window IS NOT NULL OR _hit IS NULL").select("_row", "doc_id", "_n", "_hit", "items")
    per_row = found.groupBy("_row").agg(
        F.first("doc_id", ignorenulls=True).alias("doc_id"), F.max("_n").alias("_n"), F.collect_set("_hit").alias("_hits"), F.flatten(F.collect_set("items")).alias("_items")
    )
    hit = F.array_distinct(F.flatten(F.transform("_hits", lambda h: F.sequence(h["at"], h["at"] + h["length"] - 1))))
    items = F.array_sort(F.array_distinct("_items"))
    return per_row.select(
        "doc_id",
        F.col("_n").cast("long").alias("n_words"),
        F.size(hit).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        items.alias("items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("_hits") > 0).alias("contaminated"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns."""
    key = F.xxhash64("doc_id", "text")
    marked = docs.select(F.struct(key.alias("key")).alias("doc_id"), "text")
    dirty = find_contamination(marked, benchmark, width).filter("contaminated").select(F.col("doc_id.key").alias("_key")).distinct()
    return docs.join(dirty, key == dirty["_key"], "left_anti")

"""Remove passages that occur more than once in a corpus, by suffix arrays over shards.

A passage counts from ``width`` bytes on. Each window of that width is assigned
to the anchor inside it: the substring of half that width with the smallest
hash. Equal windows have equal anchors, so runs of windows (segments) are only
compared with segments of the same anchor. Equal segments are counted, not
compared. What differs goes to shards of about a megabyte, whose suffix arrays
and common prefixes tell which windows occur again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.llm.suffix_array import permuted_common_prefixes, suffix_array
from aerostar.llm.words import RollingHash, utf8_column
from aerostar.session import materialize

_BLOCK, _LONGEST_RUN = 1 << 20, 1024


def _smallest_in_reach(h: np.ndarray, reach: int) -> np.ndarray:
    """The minimum of each ``reach`` consecutive values, from running minima within blocks of that size."""
    blocks = np.full(-(-len(h) // reach) * reach, ~np.uint64(0))
    blocks[: len(h)] = h
    blocks = blocks.reshape(-1, reach)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(h) - reach + 1], ahead[reach - 1 : len(h)])


def segments(data: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, segment hash, first window, number of windows and times the anchor occurs, for each segment of one text.

    Long texts are worked through in blocks that overlap by less than a window.
    """
    parts = [(np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3]
    for low in range(0, len(data) - width + 1, _BLOCK):
        span = RollingHash(data[low : low + _BLOCK + width - 1])
        hashes = span.windows(width // 2)
        anchors = _smallest_in_reach(hashes, width - width // 2 + 1)
        new = np.concatenate([[True], anchors[1:] != anchors[:-1]])
        first = np.flatnonzero(new)
        if np.diff(first, append=len(anchors)).max() > _LONGEST_RUN:
            since = np.arange(len(anchors)) - first[np.cumsum(new) - 1]
            first = np.flatnonzero(since % _LONGEST_RUN == 0)
        n = np.diff(first, append=len(anchors))
        hashes.sort()
        times = np.searchsorted(hashes, anchors[first], side="right") - np.searchsorted(hashes, anchors[first])
        parts.append((anchors[first], span.spans(first, first + n + width - 1), first + low, n, times))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def repeated_windows(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Per segment, a flag for each window of ``width`` bytes: whether it starts anywhere else in ``texts`` too."""
    # UTF-8 has no byte above 0xF4, which leaves 0 for the end of the shard and 1 for the ends of segments.
    t = np.frombuffer(b"\xff".join(texts) + b"\xfe", np.uint8) + np.uint8(2)
    array = suffix_array(t)
    shared = permuted_common_prefixes(t, array) >= width
    again = shared.copy()
    ranked = shared[array]
    again[array[:-1][ranked[1:]]] = True
    starts = np.cumsum([0] + [len(x) + 1 for x in texts])
    return [again[a : a + len(x) - width + 1] for a, x in zip(starts, texts, strict=False)]


def _ranges(flags: np.ndarray) -> list[int]:
    """Start and end of each run of set flags, one after the other."""
    return np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0)).tolist()


def _find_segments(docs: DataFrame, width: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_column(batch.column(1))
            long_ones = np.flatnonzero(np.diff(offsets) >= width)
            if len(long_ones):
                found = [segments(data[offsets[i] : offsets[i + 1]], width) for i in long_ones]
                anchor, segment, first, n, times = (np.concatenate(x) for x in zip(*found, strict=True))
                keys = np.repeat(batch.column(0).to_numpy(zero_copy_only=False)[long_ones], [len(f[0]) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor.view(np.int64), segment.view(np.int64), keys, first, n, times)], names=["anchor", "segment", "key", "first", "n", "times"])

    return docs.select(F.xxhash64("doc_id", "text").alias("key"), "text").mapInArrow(find, "anchor long, segment long, key long, first long, n long, times long")


def _cut_out(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The bytes of the wanted segments (``key``, ``first``, ``n`` and others), one row each."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_column(batch.column(0))
            lists = batch.column(1)
            row = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            rows = lists.flatten()
            anchor, segment, rows_n, first, n = (rows.field(i) for i in range(5))
            starts = offsets[row] + first.to_numpy()
            texts = [data[a : a + m + width - 1].tobytes() for a, m in zip(starts, n.to_numpy(), strict=True)]
            yield pa.RecordBatch.from_arrays([anchor, segment, rows_n, pa.array(texts, pa.binary())], names=["anchor", "segment", "rows", "bytes"])

    per_text = wanted.groupBy("key").agg(F.collect_list(F.struct("anchor", "segment", "rows", "first", "n")).alias("wanted"))
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), "text").join(per_text, "key").select("text", "wanted")
    return texts.mapInArrow(cut, "anchor long, segment long, rows long, bytes binary").dropDuplicates(["anchor", "segment"])


def _compare(cut: DataFrame, width: int, shard_bytes: int) -> DataFrame:
    """(anchor, segment, ranges) of the windows that other segments of the same anchor hold too, by suffix arrays."""
    total = cut.agg(F.sum(F.length("bytes"))).first()[0] or 0

    def compare(rows: pa.Table) -> pa.Table:
        texts = rows.column("bytes").to_pylist()
        flags = repeated_windows(texts, width)
        return rows.select(["anchor", "segment"]).append_column("ranges", pa.array([_ranges(f) for f in flags], pa.list_(pa.int64())))

    shard = F.pmod(F.xxhash64("anchor"), F.lit(total // shard_bytes + 1))
    return cut.withColumn("shard", shard).groupBy("shard").applyInArrow(compare, "anchor long, segment long, ranges array<long>")


def _count_windows(cut: DataFrame, width: int) -> DataFrame:
    """The same for anchors with very many different segments: every window is hashed and counted by itself."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, segment, data in zip(*(batch.column(c).to_pylist() for c in ("anchor", "segment", "bytes")), strict=True):
                h = RollingHash(np.frombuffer(data, np.uint8)).windows(width).view(np.int64)
                same = [pa.array(np.full(len(h), x)) for x in (anchor, segment)]
                yield pa.RecordBatch.from_arrays([*same, pa.array(np.arange(len(h))), pa.array(h)], names=["anchor", "segment", "at", "window"])

    windows = materialize(cut.mapInArrow(split, "anchor long, segment long, at long, window long"), "windows")
    again = windows.groupBy("window").count().filter("count > 1").select("window")
    found = windows.join(again, "window").groupBy("anchor", "segment").agg(F.collect_list("at").alias("at"))
    return found.select("anchor", "segment", F.flatten(F.transform("at", lambda i: F.array(i, i + 1))).alias("ranges"))


def find_repeats(docs: DataFrame, width: int = 400, shard_bytes: int = 1 << 20, most_segments: int = 4000) -> DataFrame:
    """(key, ranges): the byte ranges to remove from each text that has any, by the hash of its id and text.

    An anchor with more than ``most_segments`` different segments is settled
    window by window, so no shard grows with the commonest passage.
    """
    found = materialize(_find_segments(docs, width), "segments")
    shared = found.groupBy("anchor").agg(F.sum("times").alias("_times")).filter("_times > 1").select("anchor")
    found = materialize(found.join(shared, "anchor"), "shared-segments")
    distinct = found.groupBy("anchor", "segment", "n").agg(F.count("*").alias("rows"), F.max("times").alias("times"), F.min(F.struct("key", "first")).alias("_one"))
    variety = distinct.groupBy("anchor").agg(F.count("*").alias("variety"), F.max("times").alias("most_times"))
    distinct = materialize(distinct.join(variety, "anchor").select("anchor", "segment", "n", "rows", "_one.*", "variety", "most_times"), "distinct-segments")
    whole = distinct.filter("rows > 1").select("anchor", "segment", F.array(F.lit(0).cast("long"), "n").alias("ranges"))
    common = distinct.filter(F.col("variety") > most_segments).select("anchor").distinct()
    cut = materialize(_cut_out(docs, distinct.filter("variety > 1 or most_times > 1"), width), "segment-bytes")
    parts = [whole, _compare(cut.join(common, "anchor", "left_anti"), width, shard_bytes).join(whole, ["anchor", "segment"], "left_anti")]
    if not common.isEmpty():
        parts.append(_count_windows(cut.join(common, "anchor"), width).join(whole, ["anchor", "segment"], "left_anti"))
    ranges = parts[0]
    for part in parts[1:]:
        ranges = ranges.union(part)
    ranges = ranges.filter(F.size("ranges") > 0)
    moved = found.select("anchor", "segment", "key", "first").join(ranges, ["anchor", "segment"])
    return moved.groupBy("key").agg(F.collect_list(F.struct("first", "ranges")).alias("repeats"))


def _covered(repeats: list[dict] | None, length: int, width: int) -> np.ndarray:
    """Flags of the bytes inside any repeated window."""
    edges = np.zeros(length + 1, np.int64)
    for r in repeats or ():
        at = np.array(r["ranges"], np.int64) + r["first"]
        np.add.at(edges, at[::2], 1)
        np.add.at(edges, at[1::2] + width - 1, -1)
    return np.cumsum(edges[:-1]) > 0


def _with_repeats(docs: DataFrame, width: int) -> DataFrame:
    """Each row as a struct, its text, and its repeats (NULL without any)."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    return rows.join(find_repeats(docs, width), "key", "left").select("row", F.col("row.text").alias("text"), "repeats")


def measure_repeats(docs: DataFrame, width: int = 400) -> DataFrame:
    """Per document: its bytes, how many lie in repeated passages, the runs they form and the hash of the rest.

    Every byte is counted that a string of ``width`` bytes covers which starts
    anywhere else too, in the same document or another. NULL and short texts
    keep all their bytes. A repeated row repeats its whole text. Only
    ``doc_id`` and ``text`` are read.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            data, offsets = utf8_column(batch.column(1))
            out = []
            for low, high, repeats in zip(offsets[:-1], offsets[1:], batch.column(2).to_pylist(), strict=True):
                own, hit = data[low:high], _covered(repeats, high - low, width)
                out.append((high - low, int(hit.sum()), len(_ranges(hit)) // 2, hashlib.sha256(own[~hit].tobytes()).hexdigest()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(list(x)) for x in zip(*out, strict=True))], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    rows = _with_repeats(docs.select("doc_id", "text"), width).select("row.doc_id", "text", "repeats")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(measure, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame, width: int = 400) -> DataFrame:
    """The documents without their repeated passages, with all their columns; texts that lose everything are left out.

    Characters cut in half at the edge of a passage go as well. Texts that were
    NULL or empty before stay as they are.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for i, repeats in enumerate(batch.column(2).to_pylist()):
                if repeats:
                    data = np.frombuffer(texts[i].encode(), np.uint8)
                    texts[i] = data[~_covered(repeats, len(data), width)].tobytes().decode(errors="ignore") or None
            cut = pa.array([t is None and bool(r) for t, r in zip(texts, batch.column(2).to_pylist(), strict=True)], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), cut], names=["row", "text", "gone"])

    rows = _with_repeats(docs, width)
    kept = rows.mapInArrow(remove, f"row {docs.select(F.struct(*docs.columns).alias('row')).schema['row'].dataType.simpleString()}, text string, gone boolean").filter("not gone")
    return kept.select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns))

"""Language-model scores from a log-frequency Bloom filter of n-gram counts.

Counts of words and word pairs are rounded down to powers of two, and a pair
seen 2**(j-1) times or more is entered j times, as (pair, 1) to (pair, j). A
count is read back by asking for 1, 2, ... until one is missing. The filter is
cut into segments by hash, each built by one task, and has a fixed largest
size, so it can be sent to every worker. Counts too low for a full filter stay
in a table, and n-grams that the filter cannot answer are joined with it. Exact
word counts, which the base score needs, stay in a table as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.llm.words import mix, text_slices, utf8_column, word_hashes
from aerostar.session import materialize

END = np.uint64(0x5EED0E0D)
_PROBES, _BITS_PER_ENTRY = 4, 8
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)
_SLICE = 1 << 17


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with one end token after each text, the token before each, and where each text begins.

    The first token of a text follows an end token.
    """
    words, first = word_hashes(*utf8_column(texts))
    starts = first + np.arange(len(first))
    out = np.full(starts[-1], END)
    inside = np.ones(len(out), bool)
    inside[starts[1:] - 1] = False
    out[inside] = words
    return out, np.concatenate([[END], out[:-1]]), starts


def pair_hashes(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(3) + token)


def _tally(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order and how often each occurs."""
    s = np.sort(hashes)
    at = np.flatnonzero(np.concatenate([[True], s[1:] != s[:-1]]))[: len(s)]
    return s[at], np.diff(np.append(at, len(s)))


def count_words(docs: DataFrame) -> DataFrame:
    """(token, n): the exact count of every distinct token, pre-summed per batch of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found, n = _tally(np.concatenate([tokens(part.column(0))[0] for part in text_slices([batch], 0)]))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["token", "n"])

    return docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


@dataclass
class CountFilter:
    """Segments of one bit array: ``sizes`` in bits, ``offsets`` in bits, and the lowest level each stores."""

    bits: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray
    floors: np.ndarray

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """The rounded count of each hash, 0 if it was never entered (or, rarely, a little too much)."""
        return np.concatenate([np.zeros(0)] + [self._counts(hashes[k : k + _SLICE]) for k in range(0, len(hashes), _SLICE)])

    def _segments(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - (len(self.sizes) - 1).bit_length())).astype(np.int64) if len(self.sizes) > 1 else np.zeros(len(hashes), np.int64)

    def unanswered(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Whether each hash, read as ``counts``, has to be looked up in the table of low counts.

        The lowest level of a segment that left some out is looked up too: a chance hit there would read as a high count.
        """
        floors = self.floors[self._segments(hashes)]
        return (floors > 1) & (counts <= 2.0 ** (floors - 1))

    def names(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash in the table of low counts."""
        return self._segments(hashes) << 32 | (hashes & _LOW).astype(np.int64)

    def _counts(self, hashes: np.ndarray) -> np.ndarray:
        segment = self._segments(hashes)
        mark = hashes & _LOW
        level = np.zeros(len(hashes), np.int64)
        alive, j = np.flatnonzero(self.sizes[segment] > 0), 0
        level[alive] = self.floors[segment[alive]] - 1
        found = np.zeros(len(hashes), bool)
        while len(alive):
            s = segment[alive]
            hit = np.ones(len(alive), bool)
            for bit in _positions(mark[alive], level[alive] + 1, self.sizes[s]):
                bit += self.offsets[s]
                hit &= (self.bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
            alive = alive[hit]
            level[alive] += 1
            found[alive] = True
            j += 1
            if j > 40:
                break
        return np.where(found, 2.0 ** (level - 1), 0.0)


def _positions(marks: np.ndarray, level: np.ndarray, size: np.ndarray) -> Iterator[np.ndarray]:
    """The bits of (mark, level) in a segment of ``size`` bits."""
    h = mix(marks + np.asarray(level).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    a, b = h & _LOW, h >> _HALF
    for _ in range(_PROBES):
        yield (a * size) >> _HALF
        a = (a + b) & _LOW


def _segment_bits(marks: np.ndarray, counts: np.ndarray, most_bits: int) -> tuple[bytes, int, int]:
    """The packed bits of one segment, their number and the lowest level stored.

    If all levels would not fit, the lowest are left out.
    """
    level = np.frexp(counts.astype(float))[1].astype(np.int64)
    floor = 1
    while (entries := int(np.maximum(level - floor + 1, 0).sum())) * _BITS_PER_ENTRY > most_bits:
        floor += 1
    size = entries * _BITS_PER_ENTRY + 64
    on = np.zeros(-(-size // 8) * 8, bool)
    for j in range(floor, int(level.max(initial=0)) + 1):
        for bit in _positions(marks[level >= j], np.int64(j), np.uint64(size)):
            on[bit] = True
    return np.packbits(on, bitorder="little").tobytes(), size, floor


def build_filter(docs: DataFrame, n_tokens: int, most_bytes: int = 64 << 20, tokens_per_segment: int = 4_000_000) -> tuple[CountFilter, DataFrame]:
    """The filter over words and word pairs of ``docs``, of at most about ``most_bytes``, and (name, n) of those it cannot answer."""
    segments = 1 << max(4, (n_tokens // tokens_per_segment).bit_length())
    shift = np.uint64(64 - segments.bit_length() + 1)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            hashes = []
            for part in text_slices([batch], 0):
                token, before, _ = tokens(part.column(0))
                hashes += [token, pair_hashes(before, token)]
            found, n = _tally(np.concatenate(hashes))
            edges = np.searchsorted(found >> shift, np.arange(segments + 1, dtype=np.uint64))
            parts = [(found[a:b] & _LOW).astype(np.uint32).tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
            times = [n[a:b].astype(np.uint32).tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(segments, dtype=np.int32)), pa.array(parts, pa.binary()), pa.array(times, pa.binary())], names=["segment", "marks", "n"])

    def build(rows: pa.Table) -> pa.Table:
        marks = np.concatenate([np.frombuffer(x, np.uint32) for x in rows.column("marks").to_pylist()]).astype(np.uint64)
        n = np.concatenate([np.frombuffer(x, np.uint32) for x in rows.column("n").to_pylist()]).astype(np.uint64)
        both = np.sort(marks << _HALF | n)
        marks = both >> _HALF
        at = np.flatnonzero(np.concatenate([[True], marks[1:] != marks[:-1]]))[: len(marks)]
        counts = np.add.reduceat(both & _LOW, at) if len(at) else both
        bits, size, floor = _segment_bits(marks[at], counts, most_bytes * 8 // segments)
        segment = rows.column("segment")[0].as_py()
        level = np.frexp(counts.astype(float))[1]
        low = np.flatnonzero(level <= floor) if floor > 1 else np.zeros(0, np.int64)
        kept = pa.table({"segment": pa.array([segment], pa.int32()), "bits": pa.array([bits], pa.binary()), "size": [size], "floor": [floor], "name": pa.nulls(1, pa.int64()), "n": pa.nulls(1, pa.float64())})
        parts = [kept]
        for k in range(0, len(low), _SLICE):
            at_low = low[k : k + _SLICE]
            nothing = {c: pa.nulls(len(at_low), kept.schema.field(c).type) for c in ("segment", "bits", "size", "floor")}
            parts.append(pa.table({**nothing, "name": segment << 32 | marks[at][at_low].astype(np.int64), "n": 2.0 ** (level[at_low] - 1)}))
        return pa.concat_tables(parts)

    packed = docs.select("text").mapInArrow(gather, "segment int, marks binary, n binary")
    stored = materialize(packed.groupBy("segment").applyInArrow(build, "segment int, bits binary, size long, floor long, name long, n double"), "count-filter")
    built = {r["segment"]: r for r in stored.filter("segment is not null").select("segment", "bits", "size", "floor").collect()}
    parts = [built[s]["bits"] if s in built else b"" for s in range(segments)]
    lengths = np.array([len(p) for p in parts], np.uint64) * np.uint64(8)
    sizes = np.array([built[s]["size"] if s in built else 0 for s in range(segments)], np.uint64)
    floors = np.array([built[s]["floor"] if s in built else 1 for s in range(segments)], np.int64)
    return CountFilter(np.frombuffer(b"".join(parts) or b"\0", np.uint8), sizes, np.cumsum(lengths) - lengths, floors), stored.filter("name is not null").select("name", "n")


def _lists(starts: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """One list of structs per text, from fields in order of their token's position ``at``."""
    items = pa.StructArray.from_arrays([pa.array(v) for v in fields.values()], names=list(fields))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(fields["at"], starts).astype(np.int32)), items)


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """At most ``most`` tokens: all that reach the lowest count, of four steps per doubling, that few enough reach."""
    steps = sorted({int(2 ** (i / 4)) for i in range(200)})
    reached = counts.agg(*(F.count_if(F.col("n") >= s).alias(str(s)) for s in steps)).first()
    return counts.filter(F.col("n") >= next((s for s in steps if reached[str(s)] <= most), steps[-1]))


def _open_scores(scored: DataFrame, low_counts: DataFrame, pair_weight: float, base: float) -> DataFrame:
    """(row, _score): the summed log probability of the tokens whose counts the filter could not answer.

    ``open`` holds the counts that are known of each such token, ``asked`` the names of the others.
    """
    roles = ("word_n", "before_n", "pair_n")
    known = scored.select("row", F.explode("open").alias("t")).select("row", "t.*")
    asked = scored.select("row", F.explode("asked").alias("t")).select("row", "t.*").join(low_counts, "name")
    found = asked.select("row", "at", *(F.when(F.col("role") == i, F.col("n")).otherwise(0.0).alias(c) for i, c in enumerate(roles)))
    tokens = known.union(found).groupBy("row", "at").agg(*(F.max(c).alias(c) for c in roles))
    word = (1 - pair_weight) * (F.col("word_n") + 0.5) / 10**base
    pair = pair_weight * F.least(F.lit(1.0), F.col("pair_n") / F.greatest("before_n", F.lit(1.0)))
    return tokens.groupBy("row").agg(F.sum(F.log10(word + pair)).alias("_score"))


def score_texts(docs: DataFrame, learns: Column, pair_weight: float = 0.4, frequent: int = 200_000, most_bytes: int = 64 << 20) -> DataFrame:
    """Every document's token counts, base score and model score, learning from the rows where ``learns`` holds.

    The base score sums ``log10((c + 0.5) / (N + 0.5 * (V + 1)))`` over the
    words and one end token, from exact counts. The model mixes that word
    probability with the share of the preceding word's occurrences that the
    word followed, read from the filter. NULL and empty texts have the end
    token only. With nothing to learn from, every count is 0. The counts of
    at most ``frequent`` common tokens are sent to every worker, and a filter of
    about ``most_bytes``; what they do not answer is looked up by joins. Only ``doc_id``, ``text`` and the columns of
    ``learns`` are read; repeated rows each get a row.
    """
    known = docs.filter(learns)
    counts = materialize(count_words(known), "word-counts")
    totals = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    n, base = totals["n"] or 0, float(np.log10((totals["n"] or 0) + 0.5 * (totals["v"] + 1)))
    top = _most_frequent(counts, frequent).toPandas()
    common = np.sort(top["token"].to_numpy(np.int64).view(np.uint64))
    common_n = top["n"].to_numpy(np.int64)[np.argsort(top["token"].to_numpy(np.int64).view(np.uint64))]
    built, low_counts = build_filter(known, n, most_bytes)
    full = bool((built.floors > 1).any())
    model = docs.sparkSession.sparkContext.broadcast((built.bits, built.sizes, built.offsets, built.floors, common, common_n))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *parts, common, common_n = model.value
        stored = CountFilter(*parts)
        for batch in text_slices(batches, 2):
            token, before, starts = tokens(batch.column(2))
            exact = np.full(len(token), -1.0)
            if len(common):
                at = np.minimum(np.searchsorted(common, token), len(common) - 1)
                exact = np.where(common[at] == token, common_n[at], -1)
            rare = exact < 0
            word_n = np.where(rare, 0.0, exact)
            word_n[rare] = stored.counts(token[rare])
            pair_n = stored.counts(pair_hashes(before, token))
            before_n = np.concatenate([[0.0], word_n[:-1]])
            before_n[starts[:-1]] = word_n[starts[1:] - 1]
            asks = np.zeros((3, len(token)), bool)
            if full:
                pairs = pair_hashes(before, token)
                asks[0] = rare & stored.unanswered(token, word_n)
                asks[1, 1:] = asks[0, :-1]
                asks[1, starts[:-1]] = asks[0, starts[1:] - 1]
                asks[2] = stored.unanswered(pairs, pair_n)
            waits = asks.any(axis=0)
            p = (1 - pair_weight) * (word_n + 0.5) / 10**base + pair_weight * np.minimum(1, pair_n / np.maximum(before_n, 1))
            sums = lambda x: np.add.reduceat(x, starts[:-1])
            row = np.searchsorted(starts, np.flatnonzero(rare), side="right")
            ends = np.searchsorted(row, np.arange(len(starts)), side="right").astype(np.int32)
            columns = [batch.column(0), batch.column(1), np.diff(starts), sums((~rare & (exact > 0)).astype(np.int64))]
            columns += [sums(np.where(rare, 0.0, np.log10(np.maximum(exact, 0) + 0.5)) - base), sums(np.where(waits, 0.0, np.log10(p)))]
            columns += [pa.ListArray.from_arrays(pa.array(ends), pa.array(token[rare].view(np.int64)))]
            if full:
                at = np.flatnonzero(waits)
                counts_at = [np.where(a, 0.0, c)[at] for a, c in zip(asks, (word_n, before_n, pair_n), strict=True)]
                columns.append(_lists(starts, at=at, word_n=counts_at[0], before_n=counts_at[1], pair_n=counts_at[2]))
                at, role = np.nonzero(asks.T)
                names = np.stack([stored.names(h) for h in (token, before, pairs)])
                columns.append(_lists(starts, at=at, role=role, name=names[role, at]))
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=["doc_id", "row", "n_tokens", "n_known", "base_score", "score", "rare", "open", "asked"][: len(columns)])

    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    schema = f"doc_id {kind}, row long, n_tokens long, n_known long, base_score double, score double, rare array<long>"
    if full:
        schema += ", open array<struct<at: long, word_n: double, before_n: double, pair_n: double>>, asked array<struct<at: long, role: long, name: long>>"
    scored = materialize(rows.mapInArrow(score, schema), "scored")
    looked_up = scored.select("row", F.explode("rare").alias("token")).join(counts, "token", "left")
    more = looked_up.groupBy("row").agg(F.count("n").alias("_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("_base"))
    if full:
        late = _open_scores(scored, low_counts, pair_weight, base)
        scored = scored.join(late, "row", "left").withColumn("score", F.col("score") + F.coalesce("_score", F.lit(0.0)))
    return scored.select("doc_id", "row", "n_tokens", "n_known", "base_score", "score").join(more, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("_base", F.lit(0.0))).alias("base_score"), "score",
    )

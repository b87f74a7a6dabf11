"""Collocations: phrases whose words occur together far more often than their parts suggest.

Phrases that occur ``support`` times or more are found in two passes over the
texts. First the corpus is split into ``SHARDS`` shards, and each is mined
completely at the support lowered in proportion: a phrase that is frequent
overall is so in one shard at least. The union of the locally frequent phrases
is kept as a filter of fixed size, which may let others pass but loses none.
Then all phrases that pass it are counted exactly over the whole corpus.

Each shard is spread over many tasks by the hash of the phrases, so no task
holds a shard, and a very common phrase sends a few numbers per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostar.llm.words import mix, text_slices, word_spans
from aerostar.session import materialize

SHARDS = 4
#: Bits of the filter, whatever the corpus: 32 MB. A corpus with very many frequent phrases fills it, and more phrases are counted than need be.
FILTER_BITS = 1 << 28
#: Bytes of text whose phrases one mining task compares, and phrases held before they are passed on.
_BYTES_PER_PART, _PHRASES_HELD = 16 << 20, 2_000_000
#: Bytes of text whose phrases are compared at once, and phrases spelt out at once.
_SLICE, _SPELT = 4 << 20, 50_000

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[9] = 32
_PLAIN[[10, 11, 12, 13, *b".,;:!?"]] = 10


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all spans one after the other, and where each starts (one more entry than spans)."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    return data[np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])], offsets


class Phrases:
    """The words of a batch of texts and all phrases of up to ``longest`` words within its pieces."""

    def __init__(self, texts: pa.Array, longest: int) -> None:
        texts = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string()))
        _, offsets, data = texts.buffers()
        self.offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        self.data = _PLAIN[np.frombuffer(data, np.uint8)]
        self.starts, self.ends, words = word_spans(self.data, self.offsets, fold_case=False)
        piece = np.searchsorted(np.flatnonzero(self.data == 10), self.starts)
        self.hashes = {1: words}
        self.at = {1: np.arange(len(words))}
        for n in range(2, longest + 1):
            at = np.flatnonzero(piece[n - 1 :] == piece[: len(piece) - n + 1]) if len(piece) >= n else np.zeros(0, np.int64)
            h = np.full(len(at), np.uint64(n))
            for i in range(n):
                h = mix(h ^ words[at + i]) * np.uint64(0x9E3779B97F4A7C15)
            self.hashes[n], self.at[n] = mix(h), at

    def rows(self) -> np.ndarray:
        """The row that each word belongs to."""
        return np.searchsorted(self.offsets, self.starts, side="right") - 1

    def texts(self, at: np.ndarray, words: int) -> pa.Array:
        """The phrases of ``words`` words that begin at the given words, joined by single blanks."""
        own = (at[:, None] + np.arange(words)).ravel()
        # Every word is followed by a line end or a blank, which becomes the blank between words.
        data, offsets = _joined(self.data, self.starts[own], self.ends[own] + 1)
        data[offsets[1:] - 1] = 32
        first = offsets[::words]
        data, offsets = _joined(data, first[:-1], first[1:] - 1)
        return pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def _spots(low: np.ndarray, size: int) -> np.ndarray:
    """The two bits, of ``size``, that stand for each hash within its part of the filter; ``low`` holds the hashes' last 32 bits."""
    low = low.astype(np.uint64)
    return np.stack([low, mix(low + np.uint64(1))]) & np.uint64(size - 1)


def _passes(packed: np.ndarray, part_bits: int, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the filter lets pass."""
    size = FILTER_BITS >> part_bits
    part = hashes >> np.uint64(64 - part_bits) if part_bits else np.uint64(0)
    at = _spots(hashes.astype(np.uint32), size) + part * np.uint64(size)
    return ((packed[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8))) & 1).all(axis=0)


def frequent_phrase_filter(docs: DataFrame, longest: int, support: int) -> tuple[np.ndarray, int]:
    """A filter that every phrase with ``support`` occurrences passes: its packed bits, and how many leading bits of a hash name its part."""
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    part_bits = int(n_bytes // _BYTES_PER_PART).bit_length()
    local = -(-support // SHARDS)

    def passed_on(held: list[np.ndarray], shard: int) -> pa.RecordBatch:
        """The held hashes by part of the filter, each at most ``local`` times, as 32-bit numbers."""
        every = np.sort(np.concatenate(held))
        every = every[np.concatenate([np.ones(min(local, len(every)), bool), every[local:] != every[:-local]])]
        edges = np.searchsorted(every, np.arange(1 << part_bits, dtype=np.uint64) << np.uint64(64 - part_bits)) if part_bits else np.zeros(1, np.int64)
        parts = np.split(every.astype(np.uint32), edges[1:])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(parts)), pa.int32()), pa.array([shard] * len(parts), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())],
            names=["part", "shard", "hashes"],
        )

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, n = TaskContext.get().partitionId() % SHARDS, [], 0
        for batch in text_slices(batches, 0, _SLICE):
            found = Phrases(batch.column(0), longest).hashes.values()
            held += found
            n += sum(map(len, found))
            if n > _PHRASES_HELD:
                yield passed_on(held, shard)
                held, n = [], 0
        if n:
            yield passed_on(held, shard)

    def mine(rows: pa.Table) -> pa.Table:
        """The bits of all phrases of one part that are frequent in a shard."""
        part, shards = rows.column("part")[0].as_py(), rows.column("shard").to_numpy()
        bits = np.zeros(FILTER_BITS >> part_bits, bool)
        for shard in np.unique(shards):
            own = rows.column("hashes").filter(pa.array(shards == shard)).to_pylist()
            every = np.sort(np.concatenate([np.frombuffer(b, np.uint32) for b in own]))
            often = every[local - 1 :][every[local - 1 :] == every[: len(every) - local + 1]]
            bits[_spots(often, len(bits))] = True
        return pa.table({"part": pa.array([part], pa.int32()), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    mined = docs.select("text").mapInArrow(spread, "part int, shard int, hashes binary").groupBy("part").applyInArrow(mine, "part int, bits binary")
    out = np.zeros((1 << part_bits, FILTER_BITS // 8 >> part_bits), np.uint8)
    for row in mined.collect():
        out[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel(), part_bits


def count_phrases(docs: DataFrame, longest: int, support: int) -> DataFrame:
    """(lang, words, phrase, f) for all phrases of up to ``longest`` words with ``support`` or more occurrences in a language.

    ``phrase`` joins the words by single blanks. The row with no words has the
    number of all word occurrences of the language.
    """
    packed, part_bits = frequent_phrase_filter(docs, longest, support)
    shared = docs.sparkSession.sparkContext.broadcast(packed)

    def rows_of(langs: pa.Array, lang: np.ndarray, n: int, phrases: pa.Array, times: np.ndarray) -> pa.RecordBatch:
        columns = [langs.take(pa.array(lang)), pa.array(np.full(len(lang), n, np.int32)), phrases, pa.array(times.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "words", "phrase", "f"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1, _SLICE):
            found = Phrases(batch.column(1), longest)
            langs = batch.column(0).dictionary_encode()
            lang = langs.indices.to_numpy()[found.rows()]
            salt = mix(np.arange(1, len(langs.dictionary) + 1, dtype=np.uint64))
            totals = np.bincount(lang, minlength=len(langs.dictionary))
            yield rows_of(langs.dictionary, np.arange(len(totals)), 0, pa.array([""] * len(totals)), totals)
            for n, hashes in found.hashes.items():
                likely = np.flatnonzero(_passes(shared.value, part_bits, hashes))
                at = found.at[n][likely]
                _, first, times = np.unique(hashes[likely] ^ salt[lang[at]], return_index=True, return_counts=True)
                for i in range(0, len(first), _SPELT):
                    own = at[first[i : i + _SPELT]]
                    yield rows_of(langs.dictionary, lang[own], n, found.texts(own, n), times[i : i + _SPELT])

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    counts = texts.mapInArrow(count, "lang string, words int, phrase string, f long")
    return counts.groupBy("lang", "words", "phrase").agg(F.sum("f").alias("f")).filter((F.col("f") >= support) | (F.col("words") == 0))


def association() -> Column:
    """A million times a * a / (l * r), rounded down, exact for counts of up to 15 digits."""
    exact = {c: f"CAST({c} AS DECIMAL(15,0))" for c in "alr"}
    return F.expr(f"(CAST(1000000 AS DECIMAL(7,0)) * ({exact['a']} * {exact['a']})) DIV ({exact['l']} * {exact['r']})")


def find_collocations(docs: DataFrame, longest: int = 3, support: int = 10, inside_percent: int = 50, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of two to ``longest`` words in each language, with their rank.

    Words are what blanks and tabs separate, within the pieces that
    punctuation and line ends leave; A-Z are lower-cased. ``a`` counts a
    phrase, ``l`` and ``r`` the two parts of its weakest cut and ``n`` all
    words of the language; ``score`` is a million times a * a / (l * r),
    rounded down. A phrase is left out if a longer one around it accounts for
    ``inside_percent`` hundredths of its occurrences. Texts without a language
    are language ``und``; NULL texts have no words. Only ``lang`` and ``text``
    are read.
    """
    counts = materialize(count_phrases(docs, longest, support), "phrases")
    phrases = counts.filter("words > 1").select("lang", "words", "phrase", F.col("f").alias("a"))
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cut = cut.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring_index(phrase, ' ', k - words)"))
    parts = counts.filter("words > 0")
    cut = cut.join(parts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    cut = cut.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    weakest = cut.groupBy("lang", "words", "phrase", "a").agg(F.min(F.struct(association().alias("score"), "k", "l", "r")).alias("cut"))
    around = phrases.filter("words > 2").select("lang", F.split("phrase", " ").alias("w"), "words", F.col("a").alias("longer"))
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda n: F.transform(F.sequence(F.lit(1), F.col("words") - n + 1), lambda i: F.array_join(F.slice("w", i, n), " "))))
    around = around.select("lang", F.explode(spans).alias("phrase"), "longer").groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    left = weakest.join(around, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True)))
    totals = counts.filter("words = 0").select("lang", F.col("f").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

"""Near-duplicate documents by one-permutation MinHash.

One hash function splits a document's word shingles into bins; the smallest
value of each bin is its signature, and empty bins borrow from filled ones by
a fixed random order (optimal densification). Bands of the signature name the
buckets a document falls into. Only stars are compared: every member of a
bucket with its most typical one, so the pairs grow with the bucket, not with
its square. Pairs are confirmed on the full shingle sets, and links are joined
into groups. Where buckets bring texts together that no link has joined, all
that could still be alike are compared too, so no link between them is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.llm.components import connected_components
from aerostar.llm.words import mix, shingle_hashes, text_slices, utf8_column, word_hashes
from aerostar.session import materialize

BINS, ROWS_PER_BAND = 128, 4
_SHINGLES_PER_PART = 1_000_000
_SHIFT = np.uint64(64 - BINS.bit_length() + 1)
_BORROW = np.stack([np.random.default_rng(i).permutation(BINS) for i in range(BINS)])


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """The distinct shingle hashes of a document's words, sorted."""
    s = np.sort(shingle_hashes(words, width))
    return s[np.concatenate([[True], s[1:] != s[:-1]])] if len(s) else s


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One densified signature per non-empty set."""
    own = np.zeros((len(sets), BINS), np.uint64)
    for i, s in enumerate(sets):
        bins = (s >> _SHIFT).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], bins[1:] != bins[:-1]]))
        own[i, bins[first]] = s[first] | np.uint64(1)
    out = own.copy()
    rows, bins = np.nonzero(out == 0)
    for turn in range(BINS):
        if not len(rows):
            break
        out[rows, bins] = own[rows, _BORROW[bins, turn]]
        left = out[rows, bins] == 0
        rows, bins = rows[left], bins[left]
    return out


def bucket_keys(signature: np.ndarray) -> np.ndarray:
    """One key per band of each signature; equal only for the same band with the same values."""
    bands = signature.reshape(len(signature), -1, ROWS_PER_BAND)
    out = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for i in range(ROWS_PER_BAND):
        out = mix(out ^ bands[:, :, i])
    return out


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """Per row: its id and key, the hash and size of its shingle set, and its bucket keys (none for an empty set)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 2):
            words, first = word_hashes(*utf8_column(batch.column(2)))
            sets = [shingle_set(words[a:b], width) for a, b in zip(first[:-1], first[1:], strict=True)]
            sizes = np.array([len(s) for s in sets], np.int64)
            names = np.array([np.bitwise_xor.reduce(mix(s)) + np.uint64(len(s)) if len(s) else 0 for s in sets], np.uint64).view(np.int64)
            keys = bucket_keys(signatures([s for s in sets if len(s)])).view(np.int64)
            ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, keys.shape[1], 0))]).astype(np.int32)
            buckets = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(names), pa.array(sizes), buckets], names=["doc_id", "key", "set", "n_shingles", "buckets"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", _row_key().alias("key"), "text").mapInArrow(sketch, f"doc_id {kind}, key long, set long, n_shingles long, buckets array<long>")


def _candidate_pairs(sketches: DataFrame) -> DataFrame:
    """Distinct pairs of shingle sets to compare first, about one per set, which connect all sets that share a bucket.

    The hub of a bucket is the member whose buckets are fullest over all
    bands: an original shares more buckets with its edited copies than they do
    with each other. A set is compared with the fullest of its hubs, and that
    hub with the set's other hubs, which are few, as a large group has the same
    hubs in most of its buckets.
    """
    sets = sketches.filter("n_shingles > 0").groupBy("set").agg(F.first("buckets").alias("buckets"))
    rows = sets.select("set", F.explode("buckets").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    rows = materialize(rows.join(shared, "bucket"), "buckets")
    fullness = rows.groupBy("set").agg(F.sum("members").alias("fullness"))
    hubs = rows.join(fullness, "set").groupBy("bucket").agg(F.max(F.struct("fullness", "set")).alias("hub"))
    own = rows.select("bucket", "set").join(hubs, "bucket").groupBy("set").agg(F.max("hub")["set"].alias("first"), F.collect_set("hub.set").alias("hubs"))
    pairs = own.select("first", F.explode(F.array_append("hubs", F.col("set"))).alias("other")).filter("first <> other")
    return pairs.select(F.least("first", "other").alias("a"), F.greatest("first", "other").alias("b")).distinct()


def _texts(needed: DataFrame, docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """(set, text): one text for each of the needed shingle sets."""
    chosen = sketches.filter("n_shingles > 0").groupBy("set").agg(F.min("key").alias("key")).join(needed, "set")
    texts = docs.select(_row_key().alias("key"), "text").join(chosen, "key").select("set", "text")
    return materialize(texts.dropDuplicates(["set"]), "texts")


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have ``100 * intersection >= percent * union``."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_set = None, None
        for batch in text_slices(batches, 2):
            words, first = word_hashes(*utf8_column(batch.column(2)))
            others, other_first = word_hashes(*utf8_column(batch.column(3)))
            good = np.zeros(batch.num_rows, bool)
            for i, b in enumerate(batch.column(1).to_pylist()):
                if b != hub:
                    hub, hub_set = b, shingle_set(others[other_first[i] : other_first[i + 1]], width)
                own = shingle_set(words[first[i] : first[i + 1]], width)
                merged = np.sort(np.concatenate([own, hub_set]))
                common = int((merged[1:] == merged[:-1]).sum())
                good[i] = 100 * common >= percent * (len(merged) - common)
            yield batch.select([0, 1]).filter(pa.array(good))

    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(confirm, "a long, b long")


def links_between(sets: list[np.ndarray], groups: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all groups with a pair of sets at least ``percent`` hundredths alike; every pair is settled.

    Each set is reduced to how it differs from the shingles that most sets
    have. Two sets are alike if their differences are few enough or coincide
    often enough. Where none coincide, the set that differs least is alike
    with whatever any other is, so one comparison per set settles all such
    pairs. For the others, only sets with common differences are looked up, by
    their rarest ones.
    """
    sizes = np.array([len(s) for s in sets])
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    shingles, code, times = np.unique(values, return_inverse=True, return_counts=True)
    usual = np.flatnonzero(2 * times > len(sets))
    # Differences: unusual shingles a set has, and usual ones it lacks.
    has = np.zeros((len(sets), len(usual)), bool)
    place = np.full(len(shingles), -1)
    place[usual] = np.arange(len(usual))
    common = place[code] >= 0
    has[owner[common], place[code[common]]] = True
    lacks, which = np.nonzero(~has)
    who, what = np.concatenate([owner[~common], lacks]), np.concatenate([code[~common], usual[which]])
    need = (100 + percent) * np.bincount(who, minlength=len(sets)) - (100 - percent) * sizes
    alike = lambda i, shared: need[i] + need <= 2 * (100 + percent) * shared
    rarity = np.bincount(what, minlength=len(shingles))
    by_set = np.lexsort((rarity[what], who))
    own_first = np.searchsorted(who[by_set], np.arange(len(sets) + 1))
    by_shingle = np.argsort(what, kind="stable")
    holder_first = np.searchsorted(what[by_shingle], np.arange(len(shingles) + 1))

    def sharing(differences: np.ndarray) -> np.ndarray:
        found = [who[by_shingle[holder_first[x] : holder_first[x + 1]]] for x in differences]
        return np.bincount(np.concatenate(found), minlength=len(sets)) if found else np.zeros(len(sets), np.int64)

    _, group = np.unique(groups, return_inverse=True)
    names = groups[np.unique(group, return_index=True)[1]]
    links = []

    def join(i: int, others: np.ndarray) -> None:
        nonlocal group
        near = np.unique(group[others])
        links.extend((int(names[group[i]]), int(names[g])) for g in near if g != group[i])
        group = np.where(np.isin(group, near), group[i], group)

    central = int(need.argmin())
    join(central, alike(central, sharing(what[by_set[own_first[central] : own_first[central + 1]]])))
    least = need.min()
    for i in np.flatnonzero(group != np.bincount(group).argmax()):
        own = what[by_set[own_first[i] : own_first[i + 1]]]
        own = own[rarity[own] > 1]
        # At least this many differences coincide with those of any set alike.
        fewest = max(1, -(-(need[i] + least) // (2 * (100 + percent))))
        if len(own) >= fewest and sharing(own[: len(own) - fewest + 1]).any():
            shared = sharing(own)
            join(i, alike(i, shared) & (shared > 0))
    return links


def _join_open_groups(groups: DataFrame, pairs: DataFrame, texts: DataFrame, sketches: DataFrame, width: int, percent: int) -> DataFrame:
    """``groups`` (node, component) with those joined that have alike members which no star compared.

    Texts that share buckets, directly or by way of others, form a
    neighbourhood. One with several groups and pairs not compared yet is dealt
    into parts, and every two parts meet in one task.
    """
    areas = connected_components(pairs).select("node", F.col("component").alias("area"))
    sizes = sketches.filter("n_shingles > 0").groupBy(F.col("set").alias("node")).agg(F.first("n_shingles").alias("n"))
    members = areas.join(groups, "node", "left").select("node", "area", F.coalesce("component", "node").alias("group")).join(sizes, "node")
    members = materialize(members, "neighbourhoods")
    compared = pairs.join(members.select(F.col("node").alias("a"), "area"), "a").groupBy("area").agg(F.count("*").alias("compared"))
    totals = members.groupBy("area").agg(F.count("*").alias("m"), F.min("group").alias("low"), F.max("group").alias("high"), F.sum("n").alias("shingles"))
    unsettled = totals.filter("low <> high").join(compared, "area").filter("compared < m * (m - 1) / 2")
    parts = (F.lit(2) + F.floor(F.col("shingles") / _SHINGLES_PER_PART)).cast("int")
    left = materialize(members.join(unsettled.select("area", parts.alias("parts")), "area"), "unsettled")
    if left.isEmpty():
        return groups
    part = F.pmod(F.xxhash64("node"), "parts").cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: i != F.col("part"))
    dealt = left.withColumn("part", part).select("node", "area", "group", "part", F.explode(others).alias("other"))
    dealt = dealt.select("area", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"), "group", F.col("node").alias("set")).join(texts, "set")

    def compare(rows: pa.Table) -> pa.Table:
        sets = []
        for batch in text_slices(rows.select(["text"]).to_batches(), 0):
            words, first = word_hashes(*utf8_column(batch.column(0)))
            sets += [shingle_set(words[a:b], width) for a, b in zip(first[:-1], first[1:], strict=True)]
        links = links_between(sets, rows.column("group").to_numpy(), percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    joined = connected_components(dealt.groupBy("area", "one", "two").applyInArrow(compare, "a long, b long")).toDF("group", "whole")
    every = members.select("node", "group").join(joined, "group", "left")
    return every.select("node", F.coalesce("whole", "group").alias("component"))


def find_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Every row's id and key, the size of its shingle set and its group.

    Rows with equal shingle sets are one node, so exact copies make no pairs.
    Two texts are linked from ``percent`` hundredths similarity; a group is all
    that links reach. ``component_id`` is the group's smallest ``doc_id`` and
    ``first_key`` the key of one row that has it. Texts without words, NULL
    included, are groups of their own. NULL ids come last. Only ``doc_id`` and
    ``text`` are read.
    """
    sketches = materialize(_sketches(docs, width), "sketches")
    pairs = materialize(_candidate_pairs(sketches), "pairs")
    texts = _texts(pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct(), docs, sketches)
    groups = connected_components(_confirmed(pairs, texts, width, percent))
    groups = _join_open_groups(groups, pairs, texts, sketches, width, percent)
    rows = sketches.select("doc_id", "key", "n_shingles", F.col("set").alias("node")).join(groups, "node", "left")
    rows = rows.select("doc_id", "key", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).alias("group"))
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key")
    rows = materialize(rows, "grouped")
    firsts = materialize(rows.filter("group is not null").groupBy("group").agg(F.min(order).alias("first")), "firsts")
    joined = rows.join(firsts, "group", "left")
    own = F.col("group").isNull()
    return joined.select(
        "doc_id", "key", "n_shingles",
        F.when(own, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        F.when(own, F.col("key")).otherwise(F.col("first.key")).alias("first_key"),
    )


def keep_one_per_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, with all its columns: the one with the smallest id.

    Texts without words all stay. Of rows that repeat both id and text, one stays.
    """
    firsts = find_groups(docs, width, percent).filter("key = first_key").groupBy("key").agg(F.count("*").alias("rows"))
    firsts = materialize(firsts, "firsts")
    key = "_key" + "_" * max(map(len, docs.columns))  # longer than any column's name
    kept = docs.withColumn(key, _row_key()).join(firsts.select(F.col("key").alias(key)), key)
    if not firsts.filter("rows > 1").isEmpty():
        kept = kept.dropDuplicates([key])
    return kept.select(*docs.columns)

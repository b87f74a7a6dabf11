"""Spelling variants, collocations and shards on small made-up tables, against plain Python versions."""

import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import plain
from aerostar.llm import collocations, sharding, spelling_variants

DOCS = "doc_id long, text string, lang string, shard string, range int, size int"


def table(spark, texts, langs=("en",)):
    rows = [(i, t, langs[i % len(langs)], "own", 7, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def variants(words):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants.group_variants(words).collect()}


def test_words_are_runs_of_latin_letters(spark):
    docs = table(spark, ["Été ÉTÉ été9Über-the_END", None, "", "123", "ß×Ā"])
    words = [r.word for r in spelling_variants.words_of(docs).filter("doc_id < 4").collect()]
    assert sorted(words) == sorted(["Été", "ÉtÉ", "été", "Über", "the", "end"])
    assert [r.word for r in spelling_variants.words_of(docs).filter("doc_id = 4").collect()] == ["ß×"]


def test_spelling_variants_match_the_plain_version(spark):
    rng = random.Random(2)
    words = []
    for _ in range(40):
        base = "".join(rng.choice("abé") for _ in range(rng.randrange(6, 10)))
        words += [base] * rng.choice([5, 30, 200])
        for _ in range(8):
            i = rng.randrange(len(base) + 1)
            changed = rng.choice([base[:i] + base[i + 1 :], base[:i] + rng.choice("abé") + base[i:], base[:i] + rng.choice("abé") + base[i + 1 :]])
            words += [changed] * rng.choice([4, 5, 6, 25])
    words += [None, "", "short"] * 9 + ["abcdefgh"] * 5 + ["abcdefhg"] * 50  # swapped letters are two edits
    rng.shuffle(words)
    df = spark.createDataFrame([(w, 1, 2) for w in words], "word string, n int, key int")
    expected = plain.spelling_variants(words)
    assert variants(df) == expected
    assert any(form and root != form for form, root, *_ in expected.values())


def test_chains_of_forms_lead_to_one_root(spark):
    chain = ["aaaaaaa" + "b" * i for i in range(5)]
    words = [w for i, w in enumerate(chain) for _ in range(5 ** (i + 1))]
    out = variants(spark.createDataFrame([(w,) for w in words], "word string"))
    assert {root for _, root, *_ in out.values()} == {chain[-1]}
    assert variants(spark.createDataFrame([], "word string")) == {}


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_collocations_match_the_plain_version(spark, longest):
    rng = random.Random(6)
    few = [f"w{i}" for i in range(12)] + ["É", "New", "york", "x\x85y"]
    text = lambda n: "".join(rng.choice(few) + rng.choice([" ", " ", "  ", "\t", ", ", "\n", ".", " new york city "]) for _ in range(n))
    texts = [text(rng.randrange(60)) for _ in range(60)] + [None, "", " . ", "w1", "new york" * 400, "a b c d e\r" * 50]
    langs = ("en", "de", None, "und")
    docs = table(spark, texts, langs).repartition(5)
    out = collocations.find_collocations(docs, longest=longest, most=50)
    assert sorted(tuple(r) for r in out.collect()) == plain.collocations([(langs[i % 4], t) for i, t in enumerate(texts)], 10, 50, longest)
    assert collocations.find_collocations(docs.limit(0)).isEmpty()


def test_no_frequent_phrase_is_lost_in_a_full_filter(spark, monkeypatch):
    monkeypatch.setattr(collocations, "FILTER_BITS", 1 << 10)
    monkeypatch.setattr(collocations, "_BYTES_PER_PART", 1 << 12)
    monkeypatch.setattr(collocations, "_PHRASES_HELD", 500)
    rng = random.Random(7)
    texts = [" ".join(f"w{rng.randrange(40)}" for _ in range(200)) for _ in range(80)]
    out = collocations.find_collocations(table(spark, texts).repartition(6), most=10**6)
    assert sorted(tuple(r) for r in out.collect()) == plain.collocations([("en", t) for t in texts], 10, 10**6)


def test_scores_are_exact(spark):
    rows = [(10**14 + 7, 10**14 + 9, 10**14 + 7), (999_999_937, 999_999_938, 999_999_937), (10, 10, 10), (1, 10**14, 10**14)]
    out = spark.createDataFrame(rows, "a long, l long, r long").select(collocations.association().alias("s"))
    assert [r.s for r in out.collect()] == [10**6 * a * a // (x * y) for a, x, y in rows]


def shards_of(docs, path, n):
    rows = sharding.write_shards(docs, path, n).withColumn("bytes", sharding.text_size()).collect()
    shards = {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r)
    for own in shards.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
    return rows, shards


def test_shards_have_nearly_equal_bytes(spark, scratch):
    rng = random.Random(9)
    texts = ["é" * rng.randrange(400) + str(i) for i in range(3000)] + ["a common text"] * 1500 + [f"few {i // 3}" for i in range(60)] + [None, "", "long " * 400]
    docs = table(spark, texts)
    rows, shards = shards_of(docs, f"{scratch}/shards", 5)
    assert sorted((r.doc_id, r.text or "") for r in rows) == [(i, t or "") for i, t in enumerate(texts)]
    assert rows[0].range == 7 and isinstance(rows[0].shard, int)
    sizes = [sum(r.bytes for r in own) for own in shards.values()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 2100
    places = {}
    for r in rows:
        places.setdefault(r.text, set()).add(r.shard)
    assert [t for t, s in places.items() if len(s) > 1] in ([], ["a common text"])
    again = sharding.shard_documents(docs.repartition(7), 5).select("doc_id", "shard", "slot")
    assert sorted(map(tuple, again.collect())) == sorted((r.doc_id, r.shard, r.slot) for r in rows)


@pytest.mark.parametrize("texts", [[], ["one"], [None, None], ["same"] * 40])
def test_shards_of_few_or_equal_documents(spark, scratch, texts):
    rows, shards = shards_of(table(spark, texts), f"{scratch}/shards", 4)
    assert len(rows) == len(texts) and all(0 <= s < 4 for s in shards)
    if len(texts) == 40:
        assert sorted(map(len, shards.values())) == [10] * 4


def test_repeated_rows_and_missing_ids_are_sharded_once_each(spark, scratch):
    docs = table(spark, ["a b", "c", None])
    odd = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    rows, _ = shards_of(odd, f"{scratch}/shards", 3)
    assert len(rows) == 9


def test_phrases_of_a_text_need_a_small_multiple_of_its_size():
    # Words made up for the test.
    text = "\n".join(" ".join(f"word{i * j % 997}" for j in range(12)) for i in range(40_000))
    collocations.Phrases(pa.array([text]), 3)  # what is kept between texts is made here
    tracemalloc.start()
    try:
        collocations.Phrases(pa.array([text]), 3)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 16 * len(text)

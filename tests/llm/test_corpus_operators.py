"""The corpus operators on small made-up tables, against plain Python versions, and on odd rows."""

import math
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
import plain
from aerostar.llm import (
    boosting, decontamination, language_id, mixing, near_duplicates, ngram_model, quality_classifier, quality_rules, repeated_passages, suffix_array, toxicity, url_filter,
)
from aerostar.llm.samples import labelled_texts, learnable

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, key string, row int"


def sentence(rng, n, words="alder birch cedar damson elder fir gorse hazel ivy juniper larch maple".split()):
    return " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    passage, long_text = sentence(rng, 90), sentence(rng, 3000)
    own = [sentence(rng, n) for n in (1, 2, 3, 12, 40, 80, 150)]
    edited = long_text.replace("ivy1 ", "ivy2 ", 3)
    shared = [f"{sentence(rng, 20)}\n{passage} {sentence(rng, 30)}" for _ in range(4)]
    odd = [None, "", " \n\t ", "a", "!!! ### |", "é" * 500, "ab" * 600, "x\x85y z", "Ünï CÖDE words", passage + passage, "same line\n" * 30]
    return [*own, long_text, edited, long_text, *shared, *odd]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("en", "de", None)[i % 3], ("a", "a", "b", None)[i % 4], len(t or ""), 0.5, "k", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_docs(docs):
    """The same with repeated rows and rows without an id."""
    return docs.union(docs.limit(9)).union(docs.withColumn("doc_id", F.lit(None).cast("long")).limit(10))


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 2), int(i % 3 == 0)) for i in range(25)], "doc_id long, quality int, toxic int")


def by_id(df, *columns):
    return [tuple(r) for r in df.orderBy("doc_id").select(*columns).collect()]


def test_statistics_match_the_plain_version(docs, labels, texts):
    out = quality_rules.judge_quality(docs, quality_rules.fit_quality_rules(docs, labels))
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert by_id(out, *columns) == [plain.statistics(t) for t in texts]
    assert out.filter("base_failed and kept").isEmpty()


def test_contamination_matches_the_plain_version(spark, docs, texts):
    items = [(1, texts[4]), (2, texts[10]), (3, "Maple1 ivy2"), (4, ""), (5, None), (6, texts[3]), (7, texts[3])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for most in (2_000_000, 0):
        out = decontamination.find_contamination(docs, benchmark, broadcast_windows=most)
        assert by_id(out, "n_words", "n_hit", "n_items", "items_sha256") == plain.contamination(texts, items)


def test_near_duplicates_match_the_plain_version(docs, texts):
    for width, percent in ((3, 85), (5, 80)):
        out = near_duplicates.find_groups(docs, width, percent)
        assert by_id(out, "n_shingles", "component_id") == plain.linked(texts, width, percent)


def test_edited_copies_join_one_group(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(12):
        words = sentence(rng, 200).split()
        texts.append(" ".join(words))
        for _ in range(15):
            changed = list(words)
            for i in rng.sample(range(200), rng.randrange(1, 7)):
                changed[i] = "new" + str(rng.randrange(10**6))
            texts.append(" ".join(changed))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert by_id(near_duplicates.find_groups(df, 3, 85), "n_shingles", "component_id") == plain.linked(texts, 3, 85)


def test_edited_copies_without_their_original_join_one_group(spark):
    rng = random.Random(3)
    words = sentence(rng, 200).split()
    texts = []
    for _ in range(400):
        changed = list(words)
        for i in rng.sample(range(200), rng.randrange(2, 7)):
            changed[i] = "new" + str(rng.randrange(10**6))
        texts.append(" ".join(changed))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert by_id(near_duplicates.find_groups(df, 3, 85), "n_shingles", "component_id") == plain.linked(texts, 3, 85)


def test_repeated_passages_match_the_plain_version(docs, texts, monkeypatch):
    columns = ("n_bytes", "n_removed", "n_spans", "kept_sha256")
    expected = plain.repeated_bytes(texts, 400)
    assert by_id(repeated_passages.measure_repeats(docs), *columns) == expected
    find = repeated_passages.find_repeats
    monkeypatch.setattr(repeated_passages, "find_repeats", lambda d, w: find(d, w, most_segments=0))
    assert by_id(repeated_passages.measure_repeats(docs), *columns) == expected


def test_corpus_loses_repeated_passages_of_just_over_fifty_words(spark):
    rng = random.Random(5)
    passage = sentence(rng, 51, ["elm", "oak", "ash", "yew"])
    assert 250 <= len(passage) < 400
    own = [(sentence(rng, 60) + "\n", "\n" + sentence(rng, 60)) for _ in range(3)]
    df = spark.createDataFrame([(i, a + passage + b) for i, (a, b) in enumerate(own)], "doc_id long, text string")
    kept = corpus_pipeline.cut_repeated_passages(spark, df, "")
    assert by_id(kept, "text") == [((a + b).replace("\n\n", ""),) for a, b in own]


def test_suffix_arrays_sort_all_suffixes():
    rng = np.random.default_rng(1)
    for size in (1, 2, 5, 40, 41, 42, 43):
        t = np.append(rng.integers(1, 4, size), 0).astype(np.uint8)
        data = t.tobytes()
        array = suffix_array.suffix_array(t)
        assert array.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
        shared = suffix_array.permuted_common_prefixes(t, array)
        for a, b in zip(array[:-1], array[1:], strict=True):
            assert data[a : a + shared[b]] == data[b : b + shared[b]] and data[a + shared[b]] != data[b + shared[b]]


def test_language_model_counts_and_scores(docs, texts):
    out = ngram_model.score_texts(docs, learnable(), frequent=20)
    learns = {r.doc_id for r in docs.filter(learnable()).collect()}
    tokens = [plain.WORD.findall(plain.lower(t)) + ["\n"] for t in texts]
    counts = plain.Counter(w for i, t in enumerate(tokens) if i in learns for w in t)
    total = sum(counts.values())
    base = [sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in t) for t in tokens]
    got = by_id(out, "n_tokens", "n_known", "train_tokens", "base_score", "score")
    assert [g[:3] for g in got] == [(len(t), sum(counts[w] > 0 for w in t), total) for t in tokens]
    assert np.allclose([g[3] for g in got], base) and all(g[4] < 0 for g in got)


def test_model_scores_are_whole_when_the_filter_is_full(docs, texts):
    learns = {r.doc_id for r in docs.filter(learnable()).collect()}
    tokens = [["\n", *plain.WORD.findall(plain.lower(t)), "\n"] for t in texts]
    words = plain.Counter(w for i, t in enumerate(tokens) if i in learns for w in t[1:])
    pairs = plain.Counter(p for i, t in enumerate(tokens) if i in learns for p in zip(t, t[1:]))
    rounded = lambda n: 2.0 ** (n.bit_length() - 1) if n else 0.0
    whole = sum(words.values()) + 0.5 * (len(words) + 1)
    p = lambda a, b: 0.6 * (rounded(words[b]) + 0.5) / whole + 0.4 * min(1, rounded(pairs[a, b]) / max(rounded(words[a]), 1))
    # The token before a text's first word is its own end token, whose count is the same.
    expected = [sum(np.log10(p(a, b)) for a, b in zip(t, t[1:])) for t in tokens]
    for most_bytes, off in ((0, 1e-9), (1000, 0.01)):
        got = by_id(ngram_model.score_texts(docs, learnable(), frequent=0, most_bytes=most_bytes), "score")
        assert np.allclose([g[0] for g in got], expected, rtol=off)


def test_filter_reads_back_rounded_counts():
    marks, n = np.arange(1, 2001, dtype=np.uint64), np.arange(1, 2001)
    bits, size, floor = ngram_model._segment_bits(marks, n, 10**9)
    stored = ngram_model.CountFilter(np.frombuffer(bits, np.uint8), np.array([size], np.uint64), np.zeros(1, np.uint64), np.array([floor]))
    read = stored.counts(marks)
    assert (read >= 2.0 ** np.floor(np.log2(n))).all() and np.mean(read <= n) > 0.9
    assert np.mean(stored.counts(np.arange(10_000, 20_000, dtype=np.uint64)) > 0) < 0.05


def test_a_repeated_id_does_not_enlarge_the_training_sample(spark):
    docs = spark.range(5000).select((F.col("id") % 2 + 1).alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 0)], "doc_id long, quality int")
    sample = labelled_texts(docs, labels, "quality", per_class=10, max_chars=100)
    assert len(sample) == len(set(sample["doc_id"])) <= 2


def test_links_between_texts_are_complete():
    rng = np.random.default_rng(3)
    base = rng.integers(1, 2**63, 120, dtype=np.uint64)
    sets = [np.sort(np.where(rng.random(120) < rng.uniform(0, 0.2), rng.integers(1, 2**63, 120, dtype=np.uint64), base)) for _ in range(120)]
    alike = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))
    expected = groups_of(len(sets), [(i, j) for i in range(len(sets)) for j in range(i) if alike(sets[i], sets[j])])
    assert groups_of(len(sets), near_duplicates.links_between(sets, np.arange(len(sets)), 80)) == expected
    assert 10 < len(set(expected)) < 110


def groups_of(n, links):
    group = list(range(n))
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    return group


def test_columns_of_any_name_come_through_deduplication(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", "own"), (2, "a b c d e f", "other")], "doc_id long, text string, _key string")
    assert [tuple(r) for r in near_duplicates.keep_one_per_group(docs).collect()] == [(1, "a b c d e f", "own")]


def test_trees_keep_their_constraints():
    rng = np.random.default_rng(0)
    x = rng.random((2000, 2))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 0]) + 0.1 * rng.normal(size=2000) > 0.5).astype(float)
    trees = boosting.fit_boosted_trees(x, y, np.array([1, 0]))
    line = trees.probability(np.stack([np.linspace(0, 1, 300), np.full(300, 0.5)], axis=1))
    assert (np.diff(line) >= 0).all() and np.mean((trees.probability(x) > 0.5) == y) > 0.9


@pytest.mark.parametrize("kind", ["quality", "toxic"])
def test_held_out_accuracy(spark, data_root, kind):
    """Trained and measured on the smallest tables; the rows kept out of training decide."""
    read = lambda t: spark.read.parquet(str(data_root / "sf0.01" / f"{t}.parquet"))
    docs, labels = read("documents"), read("labels")
    if kind == "quality":
        scores = quality_classifier.score_quality(docs, quality_classifier.fit_quality_classifier(docs, labels))
    else:
        scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity_index(docs, labels))
    held = scores.filter(~learnable()).join(labels.select("doc_id", F.col(kind).alias("label")), "doc_id")
    assert held.agg(F.avg((F.col("predicted") == F.col("label")).cast("int"))).first()[0] > 0.85


def test_languages_of_unseen_documents(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    found = language_id.identify_languages(docs, language_id.fit_language_model(docs))
    held = found.filter(~learnable()).join(docs.filter("lang is not null"), "doc_id")
    assert held.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.95


def test_other_documents_do_not_change_the_language():
    model = language_id.train(pd.DataFrame({"text": ["Haus und Hof", "house and yard"], "lang": ["de", "en"]}), steps=5)
    together = model.document_probabilities(pa.array(["HOUSE", "house"]))
    assert np.allclose(together[1], model.document_probabilities(pa.array(["house"]))[0], atol=1e-7)


def test_blocks_do_not_change_the_nearest_examples():
    rng = random.Random(2)
    insults, fine = ["grumble", "snarlish", "bogfoot"], ["meadow", "harbour", "lantern"]  # invented words
    text = lambda y: " ".join(rng.choices(insults if y else fine, k=4) + rng.choices(fine, k=3))
    sample = pd.DataFrame([(i, text(i % 2), i % 2) for i in range(400)], columns=["doc_id", "text", "y"])
    index, whole = (toxicity.build_index(sample, block=b) for b in (16, 1024))
    counter = toxicity.TermCounter(index.terms)
    for t in (text(0), text(1), "bogfoot", "meadow lantern"):
        a, b = (i.nearest(*i.vector(counter(t)), 7)[1] for i in (index, whole))
        assert np.allclose(a, b)


def test_nearest_examples_match_plain_cosines():
    rng = random.Random(5)
    insults, fine = ["grumble", "snarlish", "bogfoot"], ["meadow", "harbour", "lantern"]  # invented words
    text = lambda y: " ".join(rng.choices(insults if y else fine, k=4) + rng.choices(fine + insults, k=2))
    sample = pd.DataFrame([(i, text(i % 2), i % 2) for i in range(300)], columns=["doc_id", "text", "y"])
    index = toxicity.build_index(sample, block=16)
    words = {t: i for t, i in index.terms.items()}

    def vector(t):
        found = [x for w in t.split() for x in toxicity.word_terms(w) if x in words]
        return {x: (1 + math.log(found.count(x))) * index.idf[words[x]] for x in found}

    def cosine(a, b):
        norms = math.sqrt(sum(v * v for v in a.values()) * sum(v * v for v in b.values()))
        return sum(v * b.get(x, 0) for x, v in a.items()) / norms if norms else 0.0

    vectors, counter = [vector(t) for t in sample["text"]], toxicity.TermCounter(index.terms)
    for t in (text(0), text(1), "bogfoot", "meadow lantern snarlish"):
        _, ids, cosines = index.score(counter(t), 9)
        every = [cosine(vector(t), v) for v in vectors]
        assert np.allclose(cosines, sorted(every, reverse=True)[:9])
        assert np.allclose(cosines, [every[i] for i in ids])


def test_toxicity_of_documents_with_text_ids(spark):
    insults = [(f"t{i}", f"you grumble snarlish {i}", 1) for i in range(40)]  # made up for the test
    rows = spark.createDataFrame(insults + [(f"f{i}", f"a meadow harbour {i}", 0) for i in range(40)], "doc_id string, text string, toxic int")
    out = toxicity.score_toxicity(rows.select("doc_id", "text"), toxicity.fit_toxicity_index(rows, rows)).collect()
    assert all(r.predicted == (r.doc_id[0] == "t") and {n[0] for n in r.neighbours} == {r.doc_id[0]} for r in out)


def test_url_rules_and_parts(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = ["http://A.Example.NET/en/x?q=1", "https://b.net/y#z", "net://net", "x", None, "", "http://notnet/", "http://e.org/a?b://c/d"]
    out = url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [(r.host, r.path) for r in out] == [plain.url_parts(u) for u in urls]
    assert [r.rule for r in out] == ["example.net/en/", "net/", None, None, None, None, None, None]
    assert all(r.verdict in ("allow", "block") for r in out)


def test_raking_meets_the_targets(spark):
    rows = [(f"s{i}", f"l{j}", "t", 100 * (i + 1) * (j + 2)) for i in range(3) for j in range(2)]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")
    even = {d: mixing.tempered_shares(cells, d, 0.0) for d in ("source", "lang", "topic")}
    sums = mixing.rake(cells, even).groupBy("source").agg(F.sum("weight").alias("w")).collect()
    assert len(sums) == 3 and all(abs(r.w - 1 / 3) < 0.01 for r in sums)


def test_targets_that_cannot_be_met_are_reported(spark, caplog):
    cells = spark.createDataFrame([("a", "x", 10), ("b", "y", 10)], "source string, lang string, tokens long")
    share = lambda name, *rows: spark.createDataFrame(rows, f"{name} string, _{name}_share double")
    targets = {"source": share("source", ("a", 0.9), ("b", 0.1)), "lang": share("lang", ("x", 0.5), ("y", 0.5))}
    gaps = {r.value: (r.target, round(r.share, 2)) for r in mixing.target_gaps(mixing.rake(cells, targets, most_rounds=2), targets).collect()}
    assert gaps == {"a": (0.9, 0.5), "b": (0.1, 0.5), "x": (0.5, 0.5), "y": (0.5, 0.5)}
    assert "off its target" in caplog.text


POWERS = {"source": 0.5, "lang": 0.5, "topic": 0.5}


def filters(docs, labels, benchmark):
    """The operators that return documents."""
    yield quality_classifier.keep_good_documents(docs, quality_classifier.fit_quality_classifier(docs, labels))
    yield near_duplicates.keep_one_per_group(docs)
    yield repeated_passages.remove_repeats(docs)
    yield decontamination.remove_contaminated(docs, benchmark)
    yield mixing.sample_mix(docs, POWERS)


@pytest.mark.parametrize("empty", [False, True])
def test_odd_and_empty_tables(spark, odd_docs, labels, empty):
    docs = odd_docs.limit(0) if empty else odd_docs
    labels = labels.limit(0) if empty else labels
    n = 0 if empty else docs.count()
    benchmark = spark.createDataFrame([] if empty else [(None, "maple1 fir2 ivy3")], "item_id long, text string")
    for out in filters(docs, labels, benchmark):
        assert [f.name for f in out.schema] == docs.columns
        assert out.count() <= n
    per_row = [
        quality_rules.judge_quality(docs, quality_rules.fit_quality_rules(docs, labels)),
        language_id.identify_languages(docs, language_id.fit_language_model(docs)),
        toxicity.score_toxicity(docs, toxicity.fit_toxicity_index(docs, labels)),
        decontamination.find_contamination(docs, benchmark),
        near_duplicates.find_groups(docs),
        repeated_passages.measure_repeats(docs),
        ngram_model.score_texts(docs, F.lit(True)),
    ]
    assert [df.count() for df in per_row] == [n] * len(per_row)
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_filter.filter_urls(pages, {}).count() == 0


def test_repeated_rows_leave_one(odd_docs):
    kept = near_duplicates.keep_one_per_group(odd_docs).filter("length(trim(text)) > 1 and doc_id is not null")
    assert kept.groupBy("doc_id").count().filter("count > 1").isEmpty()

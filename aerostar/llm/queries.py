"""The corpus operators over a folder of tables, each with its production settings.

Each query takes a session and a folder that holds ``documents`` (doc_id,
text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url) as Parquet, and covers all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.llm import collocations, decontamination, language_id, mixing, near_duplicates, ngram_model, quality_classifier, quality_rules, repeated_passages, sharding, toxicity, url_filter
from aerostar.llm.samples import learnable
from aerostar.session import new_run_folder
from aerostar.sources.lake import read_table

#: Which hosts and paths are allowed or blocked whatever the trees say; the longest fitting rule wins.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: How far the mix moves from the corpus's own shares (1) to even shares (0).
MIX_POWERS = {"source": 0.7, "lang": 0.5, "topic": 0.7}


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    docs = read_table(spark, base_dir, "documents")
    return quality_rules.judge_quality(docs, quality_rules.fit_quality_rules(docs, read_table(spark, base_dir, "labels")))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document; ``held_out`` rows took no part in training."""
    docs = read_table(spark, base_dir, "documents")
    return language_id.identify_languages(docs, language_id.fit_language_model(docs)).withColumn("held_out", ~learnable())


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality probability of every document; ``held_out`` rows took no part in training."""
    docs = read_table(spark, base_dir, "documents")
    model = quality_classifier.fit_quality_classifier(docs, read_table(spark, base_dir, "labels"))
    return quality_classifier.score_quality(docs, model).withColumn("held_out", ~learnable())


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document with its nearest examples; ``held_out`` rows are never examples."""
    docs = read_table(spark, base_dir, "documents")
    index = toxicity.fit_toxicity_index(docs, read_table(spark, base_dir, "labels"))
    return toxicity.score_toxicity(docs, index).withColumn("held_out", ~learnable())


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return url_filter.filter_urls(read_table(spark, base_dir, "pages"), URL_RULES)


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words of every document that repeat ten or more words of a benchmark item."""
    return decontamination.find_contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The probability of every document in a mix of about half the tokens, and whether it is drawn."""
    mixed = mixing.mix_documents(read_table(spark, base_dir, "documents"), MIX_POWERS)
    return mixed.select("_row.doc_id", F.col("_probability").alias("probability"), F.col("_drawn").alias("drawn"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document: 85 % of three-word shingles in common, directly or by way of others."""
    groups = near_duplicates.find_groups(read_table(spark, base_dir, "documents"), width=3, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model scores of every document; the model does not learn from ``held_out`` rows."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scores = ngram_model.score_texts(read_table(spark, base_dir, "documents"), F.coalesce(~held_out, F.lit(True)))
    return scores.withColumn("held_out", held_out)


def repeated_passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document keeps once passages of 400 or more bytes that occur again are removed."""
    return repeated_passages.measure_repeats(read_table(spark, base_dir, "documents"))


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents written to eight shards of nearly equal bytes: where each is, with the size and checksum of its text as stored."""
    stored = sharding.write_shards(read_table(spark, base_dir, "documents"), new_run_folder(spark, "shards"), 8)
    return stored.select(
        "doc_id", sharding.text_size().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of two and three words in each language."""
    return collocations.find_collocations(read_table(spark, base_dir, "documents"))

"""A training corpus from raw documents, in five stages.

Low-quality documents go, one document of each near-duplicate group stays,
repeated passages are cut, documents with benchmark passages go, and the rest
is sampled to target weights. Each stage works on what the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.llm import decontamination, mixing, near_duplicates, quality_classifier, repeated_passages
from aerostar.llm.queries import MIX_POWERS
from aerostar.session import materialize
from aerostar.sources.lake import read_table

#: Bytes from which a repeated passage is cut: nearly all passages of over 50 words are longer.
PASSAGE_BYTES = 250


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_classifier.fit_quality_classifier(docs, read_table(spark, base_dir, "labels"))
    return quality_classifier.keep_good_documents(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group with 80 % of five-word shingles in common."""
    return near_duplicates.keep_one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages of ``PASSAGE_BYTES`` or more bytes that occur again."""
    kept = repeated_passages.remove_repeats(docs, PASSAGE_BYTES)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without any ten-word passage of a benchmark item."""
    return decontamination.remove_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def sample_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """About half the tokens, drawn so that sources, languages and topics meet their target weights."""
    return mixing.sample_mix(docs, MIX_POWERS)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", sample_to_weights),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read back before the next stage."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs

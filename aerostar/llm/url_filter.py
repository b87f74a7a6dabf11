"""URL filter: allow and block rules, and boosted trees on lexical features for the rest.

The trees learn from URLs that carry a label. Features, training and scoring
all run inside Spark.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(.*)$"
FEATURES = ("length", "depth", "digit_ratio", "entropy", "parameters", "host_labels", "longest_label", "hyphens", "suffix_length", "suffix_share", "extension")


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, group), F.lit(""))


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return _part(url, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits: same host or a subdomain, and a path that starts with the rule's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def lexical_features(pages: DataFrame) -> DataFrame:
    """``pages`` (url, host, path and more) with the columns of ``FEATURES``.

    ``suffix_share`` is the share of all URLs whose host ends in the same last label.
    """
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    chars = F.split(url, "")
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length
    labels = F.split("host", r"\.")
    with_suffix = pages.withColumn("_suffix", F.element_at(labels, -1))
    counts = with_suffix.groupBy("_suffix").agg(F.count("*").alias("_urls"))
    total = counts.agg(F.sum("_urls")).first()[0] or 1
    return (
        with_suffix.join(counts, "_suffix")
        .withColumns({
            "length": F.length(url).cast("double"),
            "depth": F.size(F.split("path", "/")).cast("double"),
            "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / length,
            "entropy": -F.aggregate(F.array_remove(F.array_distinct(chars), ""), F.lit(0.0), lambda s, c: s + share(c) * F.log2(share(c))),
            "parameters": F.length(F.regexp_replace(_part(F.col("url"), 3), "[^=&]", "")).cast("double"),
            "host_labels": F.size(labels).cast("double"),
            "longest_label": F.array_max(F.transform(labels, F.length)).cast("double"),
            "hyphens": F.length(F.regexp_replace("host", "[^-]", "")).cast("double"),
            "suffix_length": F.length("_suffix").cast("double"),
            "suffix_share": F.col("_urls") / F.lit(total),
            "extension": F.col("path").rlike(r"\.[A-Za-z0-9]{1,5}$").cast("double"),
        })
        .drop("_suffix", "_urls")
    )


def filter_urls(pages: DataFrame, rules: dict[str, str], per_label: int = 10_000, trees: int = 12, depth: int = 4) -> DataFrame:
    """Every page's host, path, fitting rule and verdict.

    A rule's verdict stands. URLs without one are judged by trees trained on
    at most ``per_label`` URLs of each verdict that rules have labelled, chosen
    by a hash of the URL. With fewer than two verdicts to learn from, the only
    one seen (or allow) is given. NULL or malformed URLs have an empty host
    and path and are judged like others; repeated rows are judged alike. Only
    ``page_id`` and ``url`` are read.
    """
    parts = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    given = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else F.create_map().cast("map<string,string>")
    known = lexical_features(ruled.withColumn("given", F.when(F.col("rule").isNotNull(), F.element_at(given, F.col("rule")))))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(known)
    counts = {r["given"]: r["count"] for r in ruled.groupBy("rule").count().filter("rule is not null").groupBy(F.element_at(given, F.col("rule")).alias("given")).agg(F.sum("count").alias("count")).collect()}
    if len(counts) < 2:
        return known.select("page_id", "host", "path", "rule", F.coalesce("given", F.lit(next(iter(counts), ALLOW))).alias("verdict"), F.lit(None).cast("double").alias("block_probability"))
    u = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) / 1_000_000
    chosen = [rows.filter((F.col("given") == v) & (u < per_label / n)) for v, n in counts.items()]
    sample = chosen[0].union(chosen[1]).select("_features", (F.col("given") == BLOCK).cast("double").alias("_label"))
    learner = GBTClassifier(featuresCol="_features", labelCol="_label", predictionCol="_blocked", maxIter=trees, maxDepth=depth, seed=1)
    model = learner.setRawPredictionCol("_raw").setProbabilityCol("_p").fit(sample)
    p = vector_to_array("_p")[1]
    verdict = F.coalesce("given", F.when(p >= 0.5, F.lit(BLOCK)).otherwise(F.lit(ALLOW)))
    return model.transform(rows).select("page_id", "host", "path", "rule", verdict.alias("verdict"), p.alias("block_probability"))

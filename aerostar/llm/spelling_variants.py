"""Spelling variants of words: rare words one edit away from a much more frequent one.

Two words one edit apart are found through chunks they must share. The shorter
word is cut into two disjoint chunks, of which one edit leaves one whole; the
other word offers the grams at the places where such a chunk can reappear,
which one edit shifts by one at most. The damaged half is cut once more in the
same way, so words that meet agree in about three quarters of their letters: a
common syllable or prefix brings nobody together, and the work grows with the
number of words. Words that meet are then compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.session import materialize

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS = r"[A-Za-zÀ-ÿ]+"


def words_of(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of Latin letters in the whole texts, with A-Z lower-cased; NULL texts have none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    # Only words with capitals are translated, which costs far more than the comparison.
    return runs.withColumn("word", F.when(F.lower("word") == F.col("word"), F.col("word")).otherwise(F.translate("word", CAPITALS, CAPITALS.lower())))


def count_words(words: DataFrame, shortest: int = 6, fewest: int = 5) -> DataFrame:
    """(word, n) for the distinct values of ``word`` with at least ``shortest`` characters that occur ``fewest`` times or more."""
    return words.filter(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= fewest)


def _cut(text: Column, size: Column, grown: int) -> list[tuple[Column, Column, Column]]:
    """The two ways in which a text of ``size`` (or ``size + grown``) characters can keep a half after one edit.

    Each is (the half kept, the rest, the rest's length without ``grown``).
    """
    half = F.shiftright(size, 1)
    return [
        (F.substring(text, F.lit(1), half), F.substring(text, half + 1, size), size - half),
        (F.substring(text, half + 1 + grown, size), F.substring(text, F.lit(1), half + grown), half),
    ]


def _chunks(word: Column, size: Column, grown: int) -> Column:
    """The keys of a word: the half an edit leaves whole, and the part it leaves whole of the other half.

    ``size`` is the length of the shorter word of a pair, and ``grown`` how
    many characters longer this word is.
    """
    keys = []
    for i, (kept, rest, left) in enumerate(_cut(word, size, grown)):
        for j, (part, _, _) in enumerate(_cut(rest, left, grown)):
            keys.append(F.concat_ws("\0", size, F.lit(2 * i + j), kept, part))
    return F.array(*keys)


def near_pairs(counts: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every ordered pair of words one inserted, deleted or replaced character apart."""
    size = F.char_length("word").cast("int")
    short = counts.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(_chunks(F.col("word"), size, 0)).alias("key"))
    grams = F.concat(_chunks(F.col("word"), size, 0), _chunks(F.col("word"), size - 1, 1))
    long = counts.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.explode(grams).alias("key"))
    met = short.join(long, "key").filter((F.char_length("a") < F.char_length("b")) | (F.col("a") < F.col("b")))
    pairs = materialize(met.filter(F.levenshtein("a", "b", 1) == 1).select("a", "a_n", "b", "b_n").distinct(), "pairs")
    return pairs.toDF("word", "n", "near", "near_n").union(pairs.select("b", "b_n", "a", "a_n"))


def follow(links: DataFrame) -> DataFrame:
    """(word, root) for every word of ``links`` (word, form), where root is what the forms lead to in the end.

    Links may not form a circle. Each round doubles the steps taken.
    """
    roots = materialize(links.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if moved.filter("moved").isEmpty():
            return moved.select("word", "root")
        roots = moved.select("word", "root")


def group_variants(words: DataFrame, shortest: int = 6, fewest: int = 5, times: int = 5) -> DataFrame:
    """Every counted word with the word it is a spelling variant of.

    ``words`` has one row per occurrence in column ``word``; NULLs are left
    out and other columns ignored. A word's ``form`` is the most frequent word
    one edit away (ties: the first in code-point order), provided that it
    occurs at least ``times`` as often. ``root`` is the last of the forms that
    lead on from each other, or the word itself. ``n_near`` counts all words
    one edit away. Without words the result is empty.
    """
    counts = materialize(count_words(words, shortest, fewest), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    near = near_pairs(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form_n = -F.col("best.minus_n")
    is_form = form_n >= times * F.col("n")
    found = counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, form_n).alias("form_n")
    )
    found = materialize(found, "forms")
    roots = follow(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

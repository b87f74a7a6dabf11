"""Quality rules: boosted trees over statistics of each document.

Fixed base rules reject documents that are very short or mostly repeat
themselves; the trees, trained on labelled documents, judge the rest. More
symbols, repeated lines or repeated passages never raise a document's score:
the trees are constrained to be monotonic in these.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerostar.llm.boosting import BoostedTrees, fit_boosted_trees
from aerostar.llm.samples import labelled_texts, with_text_columns
from aerostar.llm.words import BLANKS, shingle_hashes, utf8_column, word_hashes

SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Features of the trees with their constraint: -1 never raises the quality as it grows, 0 is free.
FEATURES = {
    "log_words": 0, "word_length": 0, "symbol_share": -1, "duplicate_line_share": -1, "repeat_word_share": -1,
    "upper_share": 0, "digit_share": 0, "punctuation_share": 0, "exclamation_share": -1, "words_per_line": 0, "non_ascii_share": 0,
}

# Classes of bytes: 0 other, 1 continues a code point, 2 blank, 3 symbol, 4 upper case, 5 digit, 6 punctuation, 7 exclamation mark, 8 starts a longer code point.
_CLASS = np.zeros(256, np.uint8)
_CLASS[33:127] = 6
for _code, _chars in ((0, "abcdefghijklmnopqrstuvwxyz"), (2, BLANKS), (3, SYMBOLS), (4, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), (5, "0123456789"), (7, "!")):
    _CLASS[[ord(c) for c in _chars]] = _code
_CLASS[128:192] = 1
_CLASS[192:] = 8


def repeated_words(words: np.ndarray, first: np.ndarray, width: int = WINDOW) -> np.ndarray:
    """Per row, its words that lie in a window of ``width`` words which the row holds twice or more.

    ``words`` are the hashes of all rows' words and ``first`` where each row begins among them.
    """
    n = len(words)
    if n < width:
        return np.zeros(len(first) - 1, np.int64)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    windows = shingle_hashes(words, width)
    starts = np.flatnonzero(row[: len(windows)] == row[width - 1 :])
    keys = windows[starts] ^ (row[starts].astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    cover = np.zeros(n + 1, np.int64)
    cover[starts[again]] += 1
    cover[starts[again] + width] -= 1
    inside = np.concatenate([[0], np.cumsum(np.cumsum(cover[:n]) > 0)])
    return inside[first[1:]] - inside[first[:-1]]


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts of each text: words, their code points, symbols, repeated lines and words, lines and byte classes."""
    data, offsets = utf8_column(texts)
    words, first = word_hashes(data, offsets, fold_case=False)
    classes = _CLASS[data]
    counts = np.zeros((len(texts), 9), np.int64)
    lines = np.zeros((len(texts), 2), np.int64)
    for i, (low, high) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        counts[i] = np.bincount(classes[low:high], minlength=9)
        filled = [line for line in data[low:high].tobytes().split(b"\n") if line.strip()]
        lines[i] = len(filled), len(filled) - len(set(filled))
    return {
        "n_words": np.diff(first),
        "word_chars": np.diff(offsets) - counts[:, 1] - counts[:, 2],
        "n_symbols": counts[:, 3],
        "n_dup_lines": lines[:, 1],
        "n_repeat_words": repeated_words(words, first),
        "_lines": lines[:, 0],
        "_classes": counts,
    }


def features(s: dict[str, np.ndarray]) -> np.ndarray:
    """The trees' inputs, one column per entry of ``FEATURES``; empty texts are all zeros."""
    chars, n = np.maximum(s["word_chars"], 1), np.maximum(s["n_words"], 1)
    c = s["_classes"]
    lines = np.maximum(s["_lines"], 1)
    columns = [np.log1p(s["n_words"]), s["word_chars"] / n, s["n_symbols"] / chars, s["n_dup_lines"] / lines, s["n_repeat_words"] / n]
    columns += [c[:, k] / chars for k in (4, 5, 6, 7)] + [s["n_words"] / lines, c[:, 8] / chars]
    return np.stack(columns, axis=1)


def fit_quality_rules(docs: DataFrame, labels: DataFrame, per_class: int = 4000, max_chars: int = 20_000) -> BoostedTrees:
    """Fit the trees to ``labels.quality`` on a bounded sample (see ``labelled_texts``)."""
    sample = labelled_texts(docs, labels, "quality", per_class, max_chars)
    x = features(text_statistics(pa.array(sample["text"], pa.string())))
    return fit_boosted_trees(x, sample["y"].to_numpy(float), np.array(list(FEATURES.values())))


def judge_quality(docs: DataFrame, trees: BoostedTrees, threshold: float = 0.5) -> DataFrame:
    """Every document's statistics, quality probability and verdict.

    ``base_failed`` holds for fewer than 20 words or more than 30 % repeated
    words; such documents are not kept. Others are kept if the trees give at
    least ``threshold``. NULL and empty texts have no words and so fail the
    base rules. Repeated rows are judged alike; only ``doc_id`` and ``text``
    are read, so further columns play no part.
    """

    def judge(texts: pa.Array) -> dict[str, object]:
        s = text_statistics(texts)
        failed = (s["n_words"] < 20) | (100 * s["n_repeat_words"] > 30 * s["n_words"])
        quality = trees.probability(features(s))
        out = {k: v for k, v in s.items() if k[0] != "_"}
        return out | {"base_failed": failed, "kept": ~failed & (quality >= threshold), "quality": quality}

    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return with_text_columns(docs, judge, f"{counts}, base_failed boolean, kept boolean, quality double")

"""Toxicity by the nearest labelled examples under TF-IDF cosine similarity.

Terms are whole words and word beginnings that labelled examples show to go
with toxic or with harmless texts. The examples' vectors sit in an inverted
index whose postings are cut into blocks of examples with the largest weight
of each, so a query scores only blocks that can still hold one of its nearest
examples and still finds exactly those.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from aerostar.llm.samples import labelled_texts, with_text_columns

_WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5, 6)


def word_terms(word: str) -> list[str]:
    """A word's terms: the whole word, and its beginnings marked with a star."""
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) > n)]


class TermCounter:
    """Counts the indexed terms of texts; words that begin like none of them are passed over at once."""

    def __init__(self, terms: dict[str, int]) -> None:
        self.terms, self.heads = terms, {t.rstrip("*")[: PREFIXES[0]] for t in terms}

    def __call__(self, text: str) -> Counter:
        heads, n = self.heads, PREFIXES[0]
        words = [w for w in _WORD.findall(text.lower()) if w[:n] in heads]
        return Counter(self.terms[t] for w in words for t in word_terms(w) if t in self.terms)


@dataclass
class ExampleIndex:
    """Postings by term in order of example, with each block's bounds.

    ``starts[t, b]`` is where term ``t``'s postings for block ``b`` begin and
    ``largest[t, b]`` the largest weight there.
    """

    terms: dict[str, int]
    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    examples: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    largest: np.ndarray
    empty_rate: float
    block: int = 64
    calibration: tuple[float, float] = (4.0, -2.0)
    known: dict = field(default_factory=dict)

    def vector(self, counts: Counter) -> tuple[np.ndarray, np.ndarray]:
        """Term ids and unit-length TF-IDF weights."""
        ids = np.fromiter(sorted(counts), np.int64, len(counts))
        w = (1 + np.log([counts[t] for t in ids.tolist()])) * self.idf[ids]
        return ids, w / max(np.linalg.norm(w), 1e-12)

    def nearest(self, ids: np.ndarray, w: np.ndarray, k: int, but: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the largest positive cosine and the cosines; ties go to the first example."""
        bounds = w @ self.largest[ids]
        found, sims = np.zeros(0, np.int64), np.zeros(0)
        for b in np.argsort(-bounds, kind="stable"):
            if bounds[b] <= 0 or len(found) == k and bounds[b] < sims[-1] - 1e-9:
                break
            begin = self.starts[ids, b]
            sizes = self.starts[ids, b + 1] - begin
            at = np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            scores = np.bincount(self.examples[at] - b * self.block, np.repeat(w, sizes) * self.weights[at], self.block)
            inside = np.flatnonzero(scores > 0)
            inside = inside[inside + b * self.block != but]
            found, sims = np.concatenate([found, inside + b * self.block]), np.concatenate([sims, scores[inside]])
            order = np.lexsort((found, -np.round(sims, 9)))[:k]
            found, sims = found[order], sims[order]
        return found, sims

    def vote(self, found: np.ndarray, sims: np.ndarray) -> float:
        """The toxic share of the neighbours, nearer ones counting more, drawn towards the rate of texts without terms."""
        return float((sims @ self.toxic[found] + 0.2 * self.empty_rate) / (sims.sum() + 0.2))

    def score(self, counts: Counter, k: int) -> tuple[float, list[int], list[float]]:
        """Calibrated probability and the neighbours behind it."""
        key = tuple(sorted(counts.items()))
        if (answer := self.known.get(key)) is None:
            found, sims = self.nearest(*self.vector(counts), k) if counts else (np.zeros(0, np.int64), np.zeros(0))
            a, b = self.calibration
            p = 1 / (1 + np.exp(-(a * self.vote(found, sims) + b)))
            answer = float(p), self.ids[found].tolist(), sims.tolist()
            if len(self.known) >= 50_000:
                self.known.clear()
            self.known[key] = answer
        return answer


def select_terms(documents: Iterable[set[str]], y: np.ndarray, least: float = 7.0) -> dict[str, int]:
    """All terms of five or more texts whose presence differs between the two labels by ``least`` standard errors.

    A lower bar lets in thousands of terms that differ by chance, which blur
    the cosine and flag harmless texts.
    """
    seen, toxic = Counter(), Counter()
    for terms, label in zip(documents, y, strict=True):
        seen.update(terms)
        if label:
            toxic.update(terms)
    words = [t for t, n in seen.items() if n >= 5]
    n = np.array([seen[t] for t in words], float)
    p = np.array([toxic[t] for t in words], float)
    rate, total = y.mean(), len(y)
    z = np.abs(p - n * rate) / np.sqrt(np.maximum(n * rate * (1 - rate) * (1 - n / (total + 1)), 1e-9))
    best = sorted((-s, t) for s, t in zip(z, words, strict=True) if s >= least)
    return {t: i for i, (_, t) in enumerate(best)}


def build_index(sample: pd.DataFrame, k: int = 15, block: int = 64) -> ExampleIndex:
    """Index labelled examples (``doc_id``, ``text``, ``y``) and calibrate the votes on them, each without itself."""
    y = sample["y"].to_numpy(float)
    both = len(np.unique(y)) == 2
    terms = select_terms(({t for w in set(_WORD.findall(text.lower())) for t in word_terms(w)} for text in sample["text"]), y) if both else {}
    counter = TermCounter(terms)
    counts = [counter(t) for t in sample["text"]]
    filled = sorted((i for i, c in enumerate(counts) if c), key=lambda i: (min(counts[i]), i))  # alike examples share blocks
    empty = [y[i] for i, c in enumerate(counts) if not c]
    seen = Counter(t for i in filled for t in counts[i])
    idf = np.log((len(y) + 1) / (np.array([seen[t] for t in range(len(terms))], float) + 1)) + 1
    blocks = -(-len(filled) // block)
    ids = sample["doc_id"].to_numpy(object)[filled]
    index = ExampleIndex(terms, idf, ids, y[filled], *_postings([], 0, 0, block), (sum(empty) + 0.5) / (len(empty) + 1), block)
    vectors = [index.vector(counts[i]) for i in filled]
    index.examples, index.weights, index.starts, index.largest = _postings(vectors, len(terms), blocks, block)
    votes = np.array([index.vote(*index.nearest(*v, k, but=i)) for i, v in enumerate(vectors)] + [index.empty_rate] * len(empty))
    if terms:
        index.calibration = _logistic(votes, np.concatenate([y[filled], empty]))
    return index


def _postings(vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int, blocks: int, block: int) -> tuple[np.ndarray, ...]:
    """Examples and weights ordered by term, where each (term, block) begins, and its largest weight."""
    example = np.repeat(np.arange(len(vectors)), [len(v[0]) for v in vectors]) if vectors else np.zeros(0, np.int64)
    term = np.concatenate([v[0] for v in vectors]) if vectors else np.zeros(0, np.int64)
    weight = np.concatenate([v[1] for v in vectors]) if vectors else np.zeros(0)
    order = np.lexsort((example, term))
    cell = term * blocks + example // block
    edges = np.searchsorted(cell[order], np.arange(n_terms * blocks + 1))
    starts = edges[np.arange(n_terms)[:, None] * blocks + np.arange(blocks + 1)]
    largest = np.zeros(n_terms * blocks)
    np.maximum.at(largest, cell, weight)
    return example[order], weight[order], starts, largest.reshape(n_terms, blocks)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> tuple[float, float]:
    """Slope and offset that turn votes into probabilities, by Newton's method with a little shrinkage."""
    design = np.stack([x, np.ones(len(x))], axis=1)
    beta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        curve = design.T * (p * (1 - p)) @ design + ridge * np.eye(2)
        beta += np.linalg.solve(curve, design.T @ (y - p) - ridge * beta)
    return float(beta[0]), float(beta[1])


def fit_toxicity_index(docs: DataFrame, labels: DataFrame, per_class: int = 1500, max_chars: int = 20_000) -> ExampleIndex:
    """Index a bounded sample of the documents labelled in ``labels.toxic`` (see ``labelled_texts``)."""
    return build_index(labelled_texts(docs, labels, "toxic", per_class, max_chars))


def score_toxicity(docs: DataFrame, index: ExampleIndex, k: int = 15) -> DataFrame:
    """Every document's probability of being toxic, with its nearest examples as evidence.

    Whole texts are read. A text without any indexed term, NULL and empty ones
    included, has no neighbours and gets the rate of toxic examples without
    terms. Repeated rows are scored alike; only ``doc_id``, of any type, and
    ``text`` are read.
    """
    id_type = docs.schema["doc_id"].dataType
    neighbours = pa.list_(to_arrow_type(id_type))

    def score(texts: pa.Array) -> dict[str, object]:
        counter = TermCounter(index.terms)
        answers = [index.score(counter(t or ""), k) for t in texts.to_pylist()]
        p = np.array([a[0] for a in answers])
        return {
            "score": p,
            "predicted": (p >= 0.5).astype(np.int32),
            "neighbours": pa.array([a[1] for a in answers], neighbours),
            "similarities": pa.array([a[2] for a in answers], pa.list_(pa.float64())),
        }

    return with_text_columns(docs, score, f"score double, predicted int, neighbours array<{id_type.simpleString()}>, similarities array<double>")

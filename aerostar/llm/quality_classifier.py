"""Quality classifier: random-indexing word vectors pooled per document, then a small neural network.

Every vocabulary word has a fixed sparse random index vector; its word vector
is the sum of the index vectors seen around it. A document is the mean of its
words' vectors, and a two-layer network turns that mean into a probability,
calibrated by one temperature on documents the network did not see.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from aerostar.llm.samples import filter_by_text, labelled_texts, with_text_columns

_TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")
_SHAPES = ("<lower>", "<upper>", "<title>", "<digits>", "<other>")
_BLOCK = 100_000


def _shape(token: str) -> str:
    """The class that stands for a token outside the vocabulary."""
    if token.islower():
        return "<lower>"
    if token.isupper():
        return "<upper>"
    if token.isdigit():
        return "<digits>"
    return "<title>" if token[:1].isupper() else "<other>"


class TokenIds(dict):
    """Token to id; unknown tokens get their shape's id, which is remembered until the table holds ``limit`` entries."""

    def __init__(self, known: dict[str, int], limit: int = 500_000) -> None:
        super().__init__(known)
        self.known, self.limit = known, limit

    def __missing__(self, token: str) -> int:
        if len(self) >= self.limit:
            self.clear()
            self.update(self.known)
        found = self[token] = self.known[_shape(token)]
        return found

    def of(self, text: str) -> np.ndarray:
        tokens = _TOKEN.findall(text)
        return np.fromiter(map(self.__getitem__, tokens), np.int32, len(tokens))


@dataclass
class QualityClassifier:
    vocabulary: dict[str, int]
    vectors: np.ndarray
    scale: tuple[np.ndarray, np.ndarray]
    layers: list[np.ndarray]
    temperature: float = 1.0

    def pooled(self, texts: list[str | None]) -> np.ndarray:
        """The mean word vector of each text; zeros without words. Long texts are summed block by block."""
        ids = TokenIds(self.vocabulary)
        out = np.zeros((len(texts), self.vectors.shape[1]), np.float32)
        for i, text in enumerate(texts):
            if text and len(found := ids.of(text)):
                for k in range(0, len(found), _BLOCK):
                    out[i] += self.vectors[found[k : k + _BLOCK]].sum(axis=0)
                out[i] /= len(found)
        return out

    def probability(self, texts: list[str | None]) -> np.ndarray:
        return _sigmoid(_forward(self.layers, (self.pooled(texts) - self.scale[0]) / self.scale[1])[1] / self.temperature)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def _forward(layers: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.tanh(x @ w1 + b1)
    return hidden, (hidden @ w2 + b2)[:, 0]


def random_indexing(rows: list[np.ndarray], size: int, dimensions: int, reach: int = 2, ones: int = 4, seed: int = 3) -> np.ndarray:
    """Unit word vectors: each word's own index vector plus those of the words up to ``reach`` places away."""
    rng = np.random.default_rng(seed)
    index = np.zeros((size, dimensions), np.float32)
    for _ in range(ones):
        index[np.arange(size), rng.integers(0, dimensions, size)] += rng.choice([-1, 1], size)
    around = np.zeros_like(index)
    for ids in rows:
        for shift in range(1, min(reach, len(ids) - 1) + 1):
            for a, b in ((ids[:-shift], ids[shift:]), (ids[shift:], ids[:-shift])):
                order = np.argsort(a, kind="stable")
                words, first = np.unique(a[order], return_index=True)
                around[words] += np.add.reduceat(index[b[order]], first, axis=0)
    unit = lambda v: v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-6)
    return unit(index) + unit(around)


def train(sample: pd.DataFrame, dimensions: int = 48, hidden: int = 24, vocabulary_size: int = 30_000, epochs: int = 40, seed: int = 5) -> QualityClassifier:
    """Fit word vectors and network on texts with 0/1 labels ``y``; every fifth text only sets the temperature."""
    counts = Counter(t for text in sample["text"] for t in _TOKEN.findall(text))
    words = [*_SHAPES, *(w for w, n in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:vocabulary_size] if n >= 5)]
    vocabulary = {w: i for i, w in enumerate(words)}
    ids = TokenIds(vocabulary)
    vectors = random_indexing([ids.of(t) for t in sample["text"]], len(words), dimensions)
    rng = np.random.default_rng(seed)
    layers = [rng.normal(0, dimensions**-0.5, (dimensions, hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, (hidden, 1)), np.zeros(1)]
    model = QualityClassifier(vocabulary, vectors, (np.zeros(dimensions), np.ones(dimensions)), layers)
    x, y = model.pooled(list(sample["text"])), sample["y"].to_numpy(float)
    if not len(y):
        return model
    model.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - model.scale[0]) / model.scale[1]
    held = np.arange(len(y)) % 5 == 4
    _descend(layers, x[~held], y[~held], epochs, rng)
    if held.any():
        z = _forward(layers, x[held])[1]
        grid = np.geomspace(0.3, 10, 60)
        model.temperature = float(min(grid, key=lambda t: np.mean(np.logaddexp(0, z / t) - y[held] * z / t)))
    return model


def _descend(layers: list[np.ndarray], x: np.ndarray, y: np.ndarray, epochs: int, rng: np.random.Generator, rate: float = 3e-3, decay: float = 1e-4) -> None:
    """Adam on the logistic loss, changing ``layers`` in place."""
    mean, square = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for k in range(0, len(y), 64):
            rows = order[k : k + 64]
            hidden, z = _forward(layers, x[rows])
            out = (_sigmoid(z) - y[rows])[:, None] / len(rows)
            inner = out @ layers[2].T * (1 - hidden**2)
            slopes = [x[rows].T @ inner, inner.sum(axis=0), hidden.T @ out, out.sum(axis=0)]
            step += 1
            for p, g, m, s in zip(layers, slopes, mean, square, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * (m / (1 - 0.9**step) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8) + decay * p)


def fit_quality_classifier(docs: DataFrame, labels: DataFrame, per_class: int = 2500, max_chars: int = 20_000) -> QualityClassifier:
    """Fit to ``labels.quality`` on a bounded sample (see ``labelled_texts``)."""
    return train(labelled_texts(docs, labels, "quality", per_class, max_chars))


def score_quality(docs: DataFrame, model: QualityClassifier, threshold: float = 0.3) -> DataFrame:
    """Every document's quality probability and whether it reaches ``threshold``.

    NULL, empty and wordless texts get the network's answer for a zero vector.
    Repeated rows are scored alike; only ``doc_id`` and ``text`` are read.
    """

    def score(texts: pa.Array) -> dict[str, object]:
        p = model.probability(texts.to_pylist())
        return {"score": p, "predicted": (p >= threshold).astype(np.int32)}

    return with_text_columns(docs, score, "score double, predicted int")


def keep_good_documents(docs: DataFrame, model: QualityClassifier, threshold: float = 0.3) -> DataFrame:
    """The documents that reach ``threshold``, with all their columns."""
    return filter_by_text(docs, lambda texts: model.probability(texts.to_pylist()) >= threshold)

"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a word byte by byte in both directions and labels every byte
with a language; a document's probabilities are the mean over all its bytes.
State starts afresh at each word, so a word that occurs a thousand times in a
batch of documents is read once and counted a thousand times. Training is
plain backpropagation through time in numpy.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.llm.samples import learnable, with_text_columns
from aerostar.llm.words import utf8_column, word_spans

MAX_WORD = 24
UNKNOWN = "und"
_LETTER = re.compile("[A-Za-z]")


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return np.tanh(z * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


def _read(cell: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """States of one direction for equally long byte rows ``x``, and what the backward pass needs.

    ``cell`` holds the byte table (256, 3h), the recurrent weights (h, 3h) and
    the candidate's recurrent bias (h); gates are update, reset and candidate.
    """
    table, recurrent, bias = cell
    h = recurrent.shape[0]
    state = np.zeros((len(x), h), np.float32)
    states, kept = np.empty((x.shape[1], len(x), h), np.float32), []
    for t in range(x.shape[1]):
        given, carried = table[x[:, t]], state @ recurrent
        gates = _sigmoid(given[:, : 2 * h] + carried[:, : 2 * h])
        update, reset = gates[:, :h], gates[:, h:]
        inner = carried[:, 2 * h :] + bias
        candidate = np.tanh(given[:, 2 * h :] + reset * inner)
        kept.append((state, update, reset, inner, candidate))
        state = candidate + update * (state - candidate)
        states[t] = state
    return states, kept


def _unread(cell: list[np.ndarray], x: np.ndarray, kept: list[tuple], slope: np.ndarray) -> list[np.ndarray]:
    """Backpropagation through time: the slopes of the cell's weights given those of its states."""
    table, recurrent, bias = cell
    h = recurrent.shape[0]
    out = [np.zeros_like(p) for p in cell]
    later = np.zeros((len(x), h), np.float32)
    for t in reversed(range(x.shape[1])):
        state, update, reset, inner, candidate = kept[t]
        now = slope[t] + later
        to_candidate = now * (1 - update) * (1 - candidate**2)
        to_update = now * (state - candidate) * update * (1 - update)
        to_reset = to_candidate * inner * reset * (1 - reset)
        given = np.concatenate([to_update, to_reset, to_candidate], axis=1)
        carried = np.concatenate([to_update, to_reset, to_candidate * reset], axis=1)
        np.add.at(out[0], x[:, t], given)
        out[1] += state.T @ carried
        out[2] += carried[:, 2 * h :].sum(axis=0)
        later = now * update + carried @ recurrent.T
    return out


@dataclass
class ByteLanguageModel:
    languages: list[str]
    forward: list[np.ndarray]
    backward: list[np.ndarray]
    output: list[np.ndarray]

    def _states(self, x: np.ndarray) -> tuple[np.ndarray, list, list]:
        ahead, kept_ahead = _read(self.forward, x)
        back, kept_back = _read(self.backward, x[:, ::-1])
        return np.concatenate([ahead, back[::-1]], axis=2), kept_ahead, kept_back

    def position_probabilities(self, x: np.ndarray) -> np.ndarray:
        """Language probabilities of every byte of equally long rows: (length, rows, languages)."""
        z = self._states(x)[0] @ self.output[0] + self.output[1]
        p = np.exp(z - z.max(axis=2, keepdims=True))
        return p / p.sum(axis=2, keepdims=True)

    def document_probabilities(self, texts: pa.Array) -> np.ndarray:
        """The mean of the byte probabilities of each text; zeros without words."""
        data, offsets = utf8_column(texts)
        starts, ends, hashes = word_spans(data, offsets, MAX_WORD, fold_case=False)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        sums = np.zeros((len(first), len(self.languages)), np.float32)
        lengths = (ends - starts)[first]
        for n in np.unique(lengths):
            rows = np.flatnonzero(lengths == n)
            for k in range(0, len(rows), 8192):
                part = rows[k : k + 8192]
                sums[part] = self.position_probabilities(data[starts[first[part], None] + np.arange(n)]).sum(axis=0)
        row = np.searchsorted(offsets, starts, side="right") - 1
        out = np.stack([np.bincount(row, sums[which, j], len(texts)) for j in range(len(self.languages))], axis=1)
        return out / np.maximum(np.bincount(row, ends - starts, len(texts)), 1)[:, None]


def train(sample: pd.DataFrame, hidden: int = 16, steps: int = 500, batch: int = 384, seed: int = 2) -> ByteLanguageModel:
    """Fit to texts with a ``lang`` value, drawing the same number of words from each language."""
    languages = sorted(sample["lang"].unique())
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
    cell = lambda: [draw(256, 3 * hidden), draw(hidden, 3 * hidden), np.zeros(hidden, np.float32)]
    model = ByteLanguageModel(languages, cell(), cell(), [draw(2 * hidden, len(languages)), np.zeros(len(languages), np.float32)])
    words: dict[int, list[tuple[np.ndarray, int]]] = {}
    for code, language in enumerate(languages):
        data, offsets = utf8_column(pa.array(sample["text"][sample["lang"] == language], pa.string()))
        starts, ends, _ = word_spans(data, offsets, MAX_WORD)
        chosen = rng.choice(len(starts), min(len(starts), 20_000), replace=False) if len(starts) else []
        for i in chosen:
            words.setdefault(int(ends[i] - starts[i]), []).append((data[starts[i] : ends[i]], code))
    if not words:
        return model
    sets = {n: (np.stack([w for w, _ in ws]), np.array([c for _, c in ws])) for n, ws in words.items()}
    lengths = np.array(sorted(sets))
    share = np.array([len(sets[n][1]) * n for n in lengths], float)
    parameters = [*model.forward, *model.backward, *model.output]
    mean, square = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        x, y = sets[int(rng.choice(lengths, p=share / share.sum()))]
        rows = rng.integers(0, len(y), batch)
        slopes = _slopes(model, x[rows], y[rows])
        for p, g, m, s in zip(parameters, slopes, mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= 0.01 * (1 - step / (steps + 1)) * m / (1 - 0.9**step) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
    return model


def _slopes(model: ByteLanguageModel, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """The slopes of all weights for the mean log loss over every byte of ``x``, whose rows have languages ``y``."""
    states, kept_ahead, kept_back = model._states(x)
    z = states @ model.output[0] + model.output[1]
    p = np.exp(z - z.max(axis=2, keepdims=True))
    p /= p.sum(axis=2, keepdims=True)
    p[:, np.arange(len(y)), y] -= 1
    p /= x.size
    back = p @ model.output[0].T
    h = back.shape[2] // 2
    flat = states.reshape(-1, 2 * h)
    return [
        *_unread(model.forward, x, kept_ahead, back[:, :, :h]),
        *_unread(model.backward, x[:, ::-1], kept_back, back[::-1, :, h:]),
        flat.T @ p.reshape(len(flat), -1),
        p.sum(axis=(0, 1)),
    ]


def fit_language_model(docs: DataFrame, per_language: int = 300, max_languages: int = 200, max_chars: int = 20_000) -> ByteLanguageModel:
    """Fit on about ``per_language`` learnable documents of each of the ``max_languages`` most frequent languages.

    Documents are chosen by a hash of their id. Texts over ``max_chars``
    characters are not used as examples, so the sample stays bounded.
    """
    usable = docs.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & learnable())
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()}
    if not counts:
        return train(pd.DataFrame({"text": [], "lang": []}, dtype=object))
    u = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*(F.lit(v) for lang, n in counts.items() for v in (lang, per_language / n)))
    sample = usable.filter((F.length("text") <= max_chars) & (u < F.element_at(share, F.col("lang"))))
    return train(sample.orderBy("doc_id", "text").toPandas())


def identify_languages(docs: DataFrame, model: ByteLanguageModel) -> DataFrame:
    """The most probable language of every document and its probability.

    NULL texts and texts without any letter are ``und`` with score 0; so is
    everything when the model has no language. Ties go to the first language
    in alphabetical order. Only ``doc_id`` and ``text`` are read.
    """

    def identify(texts: pa.Array) -> dict[str, object]:
        written = np.array([bool(t) and bool(_LETTER.search(t) or any(map(str.isalpha, t))) for t in texts.to_pylist()], bool)
        if not model.languages:
            written[:] = False
            p = np.zeros((len(texts), 1))
        else:
            p = model.document_probabilities(texts)
        best = p.argmax(axis=1)
        names = np.array([*model.languages, UNKNOWN], object)
        return {"lang_pred": names[np.where(written, best, -1)], "score": np.where(written, np.clip(p.max(axis=1), 0, 1), 0.0)}

    return with_text_columns(docs, identify, "lang_pred string, score double")

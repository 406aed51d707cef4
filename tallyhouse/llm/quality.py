"""Document quality from random-indexing word vectors and a small network.

Random indexing gives each word form a fixed sparse random vector and adds up
the vectors of its neighbours; word forms used alike get alike sums. A document
is the mean of its words' vectors, scored by a two-layer network. The network's
logits are divided by a temperature fitted on rows that it wasn't trained on,
which turns its scores into probabilities.

Training reads a bounded sample of labelled documents as sequences of word-form
numbers. Scoring reads every document, in one pass and without a shuffle.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.llm.text import map_texts

FORMS = 1 << 14  # numbers of word forms; 0 stands for a repetition of the word before
_PARTS = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+").findall


class _FormNumbers(dict):
    """Numbers of word forms: short words whole, long ones by their last letters, upper case marked."""

    def __missing__(self, part: str) -> int:
        form = part.lower()
        if len(form) > 6:
            form = "~" + form[-3:]
        if len(part) > 1 and part.isupper():
            form = "^" + form
        number = 1 + zlib.crc32(form.encode()) % (FORMS - 1)
        if len(part) <= 32 and len(self) < 200_000:
            self[part] = number
        return number


def form_numbers(text: str, numbers: _FormNumbers) -> np.ndarray:
    parts = _PARTS(text)
    found = np.fromiter(map(numbers.__getitem__, parts), np.uint16, len(parts))
    found[1:][found[1:] == found[:-1]] = 0
    return found


@dataclass
class QualityModel:
    vectors: np.ndarray  # FORMS x dimensions
    mean: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float = 1.0

    def pool(self, forms: np.ndarray) -> np.ndarray:
        """Mean vector of a document; the zero vector for one without words."""
        counts = np.bincount(forms, minlength=FORMS)
        used = np.flatnonzero(counts)
        return counts[used].astype(np.float32) @ self.vectors[used] / max(1, len(forms))

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh((pooled - self.mean) / self.spread @ self.hidden + self.hidden_bias) @ self.out + self.out_bias

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -30, 30)))


def word_vectors(sequences: list[np.ndarray], dimensions: int, reach: int, seed: int) -> np.ndarray:
    """Sum of the random index vectors around each word form, scaled to length 1."""
    rng = np.random.default_rng(seed)
    index = rng.choice(np.array([-1, 0, 1], np.float32), (FORMS, dimensions), p=[0.05, 0.9, 0.05])
    sums = np.zeros((FORMS, dimensions), np.float32)
    for forms in sequences:
        for shift in range(1, reach + 1):
            for word, neighbour in ((forms[shift:], forms[:-shift]), (forms[:-shift], forms[shift:])):
                if len(word):
                    order = np.argsort(word, kind="stable")
                    word = word[order]
                    first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
                    sums[word[first]] += np.add.reduceat(index[neighbour[order]], first)
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-6)


def train(sample: DataFrame, dimensions: int = 64, reach: int = 2, units: int = 24, epochs: int = 60,
          seed: int = 7) -> QualityModel:
    """Train on a bounded sample of (text, label); an empty one gives a model that answers one half."""
    def numbers():
        known = _FormNumbers()
        return lambda text: (form_numbers(text, known).tobytes(),)

    rows = map_texts(sample, "text", "forms binary", numbers).collect()
    rows.sort(key=lambda r: (bytes(r["forms"]), r["label"]))
    rng = np.random.default_rng(seed)
    rng.shuffle(rows)
    sequences = [np.frombuffer(r["forms"], np.uint16) for r in rows]
    labels = np.array([r["label"] for r in rows], np.float32)
    model = QualityModel(word_vectors(sequences, dimensions, reach, seed), np.zeros(dimensions, np.float32),
                         np.ones(dimensions, np.float32),
                         rng.normal(0, dimensions ** -0.5, (dimensions, units)).astype(np.float32),
                         np.zeros(units, np.float32), np.zeros(units, np.float32), 0.0)
    if not rows:
        return model
    pooled = np.stack([model.pool(s) for s in sequences])
    model.mean, model.spread = pooled.mean(0), pooled.std(0) + 1e-4
    held = max(1, len(rows) // 6)
    x, y = (pooled[held:] - model.mean) / model.spread, labels[held:]
    model.out = rng.normal(0, units ** -0.5, units).astype(np.float32)
    weights = [model.hidden, model.hidden_bias, model.out, np.zeros(1, np.float32)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs if len(y) else 0):
        order = rng.permutation(len(y))
        for start in range(0, len(y), 128):
            rows_now = order[start:start + 128]
            inner = np.tanh(x[rows_now] @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-np.clip(inner @ weights[2] + weights[3], -30, 30))) - y[rows_now]) / len(rows_now)
            back = np.outer(error, weights[2]) * (1 - inner ** 2)
            gradients = [x[rows_now].T @ back, back.sum(0), inner.T @ error, error.sum(keepdims=True)]
            step += 1
            for w, g, (m, v) in zip(weights, gradients, moments, strict=True):
                g = g + 1e-4 * w
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
    model.hidden, model.hidden_bias, model.out, model.out_bias = *weights[:3], float(weights[3][0])
    model.temperature = fit_temperature(model.logits(pooled[:held]), labels[:held])
    return model


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which held-back labels are likeliest."""
    choices = np.geomspace(0.5, 8, 60)
    losses = [np.logaddexp(0, np.where(labels > 0, -1, 1) * logits / t).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def score(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Replace the text by ``score``, the probability that the document is of good quality.

    Null and empty texts have no words and get the score of the zero vector;
    repeated rows get equal scores.
    """
    def scorer():
        numbers = _FormNumbers()
        return lambda text: (float(model.probability(model.pool(form_numbers(text, numbers)))),)

    return map_texts(docs, text_col, "score double", scorer)

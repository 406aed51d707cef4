"""Toxicity by multiple-instance learning over sentences.

Only documents carry labels, but it is single sentences that offend. Each
sentence gets a logistic score from its words, and the document's probability
is the noisy-or of its sentences: it is toxic unless every sentence is clean.
Training pushes the document's error down to the sentences that caused it, so
the model also tells where the offending sentences are. A monotone curve fitted
afterwards turns the noisy-or into a calibrated probability; it changes no order.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.llm.text import map_texts

BUCKETS = 1 << 18


class _WordNumbers(dict):
    """Word to 2 * bucket, plus 1 if a sentence ends with it; marks around a word don't count."""

    def __missing__(self, word: str) -> int:
        bare = word.strip("\"'()[]{}<>.,;:!?*#$%&|-_/\\")
        number = 2 * (1 + zlib.crc32(bare.encode()) % (BUCKETS - 1) if bare else 0) + (word[-1] in ".!?")
        if len(word) <= 32 and len(self) < 200_000:
            self[word] = number
        return number


def sentence_words(text: str, numbers: _WordNumbers) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and sentence number of each word; line ends end sentences too."""
    words = text.lower().replace("\n", " . ").split()
    found = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
    ends = found & 1
    return found >> 1, np.cumsum(ends) - ends


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float
    slope: float = 1.0  # of the calibration curve, over the log of the doubt below
    shift: float = 0.0

    def sentence_logits(self, buckets: np.ndarray, sentences: np.ndarray) -> np.ndarray:
        return np.bincount(sentences, self.weights[buckets]) + self.bias

    def assess(self, buckets: np.ndarray, sentences: np.ndarray) -> tuple[float, list[int]]:
        """Document probability, and the words [start, end) of each sentence that is likelier toxic than not."""
        if not len(buckets):
            return 0.0, []
        logits = self.sentence_logits(buckets, sentences)
        spans: list[int] = []
        for s in np.flatnonzero(logits > 0).tolist():
            spans += np.searchsorted(sentences, [s, s + 1]).tolist()
        return float(self.calibrated(np.logaddexp(0, logits).sum())), spans

    def calibrated(self, doubt: np.ndarray) -> np.ndarray:
        """Probability for ``doubt``, minus the log of the noisy-or's chance that every sentence is clean."""
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log(doubt + 1e-12) + self.shift, -30, 30)))


def train(sample: DataFrame, epochs: int = 150, rate: float = 0.05, ridge: float = 1e-4,
          evidence: float = 20.0) -> ToxicityModel:
    """Train on a bounded sample of (text, label).

    Only words whose presence tells something about the label get a weight:
    those with a log-likelihood ratio (G-test) of at least ``evidence``. An
    empty sample gives a model that finds nothing toxic.
    """
    def numbers():
        known = _WordNumbers()
        return lambda text: tuple(a.astype(np.int32).tobytes() for a in sentence_words(text, known))

    rows = map_texts(sample, "text", "buckets binary, sentences binary", numbers).collect()
    rows = sorted((r for r in rows if r["buckets"]), key=lambda r: (bytes(r["buckets"]), r["label"]))
    model = ToxicityModel(np.zeros(BUCKETS), -7.0)
    if not rows:
        return model
    labels = np.array([r["label"] for r in rows])
    documents = [np.unique(np.frombuffer(r["buckets"], np.int32)) for r in rows]
    kept = np.flatnonzero(association(documents, labels) >= evidence)
    slot = np.full(BUCKETS, -1, np.int32)
    slot[kept] = np.arange(len(kept))
    words, sentence_of, first, n = [], [], [], 0
    for r in rows:
        own, at = slot[np.frombuffer(r["buckets"], np.int32)], np.frombuffer(r["sentences"], np.int32)
        words.append(own[own >= 0])
        sentence_of.append(at[own >= 0] + n)
        first.append(n)
        n += int(at[-1]) + 1
    words, sentence_of = np.concatenate(words), np.concatenate(sentence_of)
    document = np.repeat(np.arange(len(rows)), np.diff(np.r_[first, n]))
    weights = np.zeros(len(kept) + 1)  # the last one is the bias
    weights[-1] = model.bias
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, epochs + 1):
        logits = np.bincount(sentence_of, weights[words], n) + weights[-1]
        clean = np.bincount(document, np.logaddexp(0, logits))  # minus the log of "no sentence is toxic"
        pull = np.where(labels > 0, -1 / np.expm1(np.clip(clean, 1e-6, 500)), 1.0) / len(rows)
        by_sentence = pull[document] / (1 + np.exp(-logits))
        gradient = np.r_[np.bincount(words, by_sentence[sentence_of], len(kept)), by_sentence.sum()]
        gradient[:-1] += ridge * weights[:-1]
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient ** 2 - square)
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    model.weights[kept] = weights[:-1]
    model.bias = float(weights[-1])
    doubt = np.log(np.bincount(document, np.logaddexp(0, np.bincount(sentence_of, weights[words], n) + model.bias)) + 1e-12)
    curve = np.zeros(2)
    design = np.stack([doubt, np.ones_like(doubt)], 1)
    for _ in range(25):  # Newton's method for the two parameters, with a small ridge
        p = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2)
        curve -= np.linalg.solve(hessian, design.T @ (p - (labels > 0)) + 1e-2 * curve)
    if curve[0] > 0:
        model.slope, model.shift = map(float, curve)
    return model


def association(documents: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """G-test statistic of each bucket's presence against the label."""
    total = np.array([(labels <= 0).sum(), (labels > 0).sum()], float)
    present = np.stack([np.bincount(np.concatenate([d for d, y in zip(documents, labels > 0, strict=True) if y == side]
                                                   or [np.zeros(0, np.int64)]), minlength=BUCKETS)
                        for side in (False, True)])
    out = np.zeros(BUCKETS)
    for seen in (present, total[:, None] - present):
        expected = seen.sum(0) * (total / total.sum())[:, None]
        out += 2 * (seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))).sum(0)
    return out


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Replace the text by ``score`` (probability that it is toxic) and ``offending``.

    ``offending`` lists the word ranges [start, end), flattened, of sentences
    that are likelier toxic than not. Texts without words score 0.
    """
    def scorer():
        numbers = _WordNumbers()
        return lambda text: model.assess(*sentence_words(text, numbers))

    return map_texts(docs, text_col, "score double, offending array<int>", scorer)

"""Quality rules from line labels: which lines are content, which are boilerplate.

A linear-chain conditional random field labels the lines of a document from
features of each line and of its neighbours' labels; Viterbi decoding gives the
likeliest labelling of the whole document. A document is kept when enough of
its text is content and it passes plain limits on length and repetition.

The field learns from documents labelled good or bad as a whole: the lines of a
good document count as content, those of a bad one as boilerplate.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.llm import crf
from tallyhouse.llm.text import map_texts

CONTENT, BOILERPLATE = 0, 1
FEATURES = 9
_SYMBOLS = "#*$%&|<>"
_NO_SPACE = dict.fromkeys(map(ord, " \t\n\v\f\r"))
_NO_SYMBOL = dict.fromkeys(map(ord, _SYMBOLS))


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows and character counts of the lines that hold a word."""
    rows, sizes, seen = [], [], set()
    for line in text.split("\n"):
        words = line.encode().split()
        if not words:
            continue
        n, size = len(words), len(line)
        repeats = 1 - len(set(words)) / n
        rows.append((1.0, min(n, 40) / 40, (size - len(line.translate(_NO_SYMBOL))) / n, line.count("!") / n,
                     line.isupper(), repeats, repeats > 0.7 and n > 5, line in seen, line.count("|") > 1))
        sizes.append(size)
        seen.add(line)
    return np.array(rows, np.float32).reshape(-1, FEATURES), np.array(sizes, np.int64)


@dataclass
class LineModel:
    weights: np.ndarray  # features x 2
    transitions: np.ndarray

    def labels(self, features: np.ndarray) -> np.ndarray:
        if not len(features):
            return np.zeros(0, np.int8)
        return crf.viterbi((features @ self.weights)[:, None, :], self.transitions)[:, 0]

    def content_share(self, text: str) -> float:
        """Share of the characters that stand in content lines; 0 without words."""
        features, sizes = line_features(text)
        if not len(sizes):
            return 0.0
        return float(sizes[self.labels(features) == CONTENT].sum() / sizes.sum())


def train(sample: DataFrame, epochs: int = 80, rate: float = 0.1, ridge: float = 1e-3) -> LineModel:
    """Train on a bounded sample of (text, label), label 1 for good documents."""
    rows = map_texts(sample, "text", "features binary",
                     lambda: lambda text: (line_features(text)[0].tobytes(),)).collect()
    rows = sorted(((bytes(r["features"]), r["label"]) for r in rows if r["features"]), key=lambda r: (-len(r[0]), r))
    model = LineModel(np.zeros((FEATURES, 2)), np.zeros((2, 2)))
    if not rows:
        return model
    documents = [np.frombuffer(f, np.float32).reshape(-1, FEATURES) for f, _ in rows]
    goals = [CONTENT if label else BOILERPLATE for _, label in rows]
    # Documents of similar length share a batch, so that little of it is padding.
    batches = []
    for start in range(0, len(documents), 256):
        part = documents[start:start + 256]
        lengths = np.array([len(d) for d in part])
        x = np.zeros((lengths.max(), len(part), FEATURES), np.float32)
        for i, d in enumerate(part):
            x[:len(d), i] = d
        live = np.arange(len(x))[:, None] < lengths
        goal = np.where(live, np.array(goals[start:start + 256]), 0)
        batches.append((x, lengths, live, goal, (np.eye(2)[goal] * live[..., None])))
    steps, squares = [model.weights, model.transitions], [np.zeros((FEATURES, 2)), np.zeros((2, 2))]
    for _ in range(epochs):
        for x, lengths, live, goal, wanted in batches:
            tags, pairs = crf.marginals(x @ model.weights, lengths, model.transitions)
            n = live.sum()
            gradients = [np.einsum("tbf,tbk->fk", x, tags - wanted) / n + ridge * model.weights,
                         (pairs - crf.observed_pairs(goal, lengths, 2)) / n + ridge * model.transitions]
            for w, g, square in zip(steps, gradients, squares, strict=True):
                square += g ** 2
                w -= rate * g / (np.sqrt(square) + 1e-8)
    return model


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """Words inside windows of ``width`` words that occur at least twice."""
    runs = list(zip(*[words[k:] for k in range(width)], strict=False))
    if len(set(runs)) == len(runs):
        return 0
    counts = Counter(runs)
    starts = np.fromiter((counts[r] > 1 for r in runs), np.int64, len(runs))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:len(runs)] += starts
    edges[width:width + len(runs)] -= starts
    return int((np.cumsum(edges) > 0).sum())


def assess(docs: DataFrame, model: LineModel, least_content: float = 0.5, least_words: int = 10,
           most_repeated: int = 20, text_col: str = "text") -> DataFrame:
    """Replace the text by its line and word statistics and the verdict ``kept``.

    Columns: n_words, word_chars (code points in words), n_symbols,
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words
    (words in repeated windows of five), base_failed (fewer than
    ``least_words`` words, or more than ``most_repeated`` percent of them
    repeated), content_share and kept. Null and empty texts have no words and
    are not kept.
    """
    def rules(text: str) -> tuple:
        words = text.encode().split()
        lines = [line for line in text.split("\n") if line.encode().split()]
        repeated = repeated_words(words)
        failed = len(words) < least_words or 100 * repeated > most_repeated * len(words)
        share = model.content_share(text)
        return (len(words), len(text.translate(_NO_SPACE)), len(text) - len(text.translate(_NO_SYMBOL)),
                len(lines) - len(set(lines)), repeated, failed, share, not failed and share >= least_content)

    return map_texts(docs, text_col, "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                     "n_repeat_words bigint, base_failed boolean, content_share double, kept boolean", lambda: rules)

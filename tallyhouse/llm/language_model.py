"""Hidden Markov language model over whole collections.

Words fall into classes: the most frequent words have one each, the others
share one with words of the same ending. The model's probability of a text is
that of its class sequence, from a hidden Markov model, times that of each word
within its class, from counts:

1. Every task counts the words of its documents; the counts are summed by word.
2. Baum-Welch starts on a bounded sample, then runs over all training
   documents: each task adds up its expected counts, Spark sums them, and the
   driver only sees one row per class.
3. The scaled forward recursion scores every document exactly. Long documents
   are cut into pieces that run side by side from every possible state; joining
   the pieces gives the same likelihood as one long run.

Counts of frequent words travel with the tasks, in a table of fixed size. The
other words of each document are joined with the counts table.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.text import most_frequent
from tallyhouse.session import work_dir

TOP, ENDINGS = 2048, 2048
CLASSES = TOP + ENDINGS
END = b""  # closes every document; no word is empty
_PIECE = 1024
_LONGEST = 1 << 16  # words up to which a text is run whole


class _Words(dict):
    """Numbers the words met so far; ``ids`` and ``endings`` hold their 64-bit ids and ending classes."""

    def __init__(self) -> None:
        super().__init__()
        self.ids, self.endings = array("q"), array("i")

    def __missing__(self, word: bytes) -> int:
        self[word] = slot = len(self.ids)
        self.ids.append(word_id(word))
        self.endings.append(TOP + xxhash.xxh3_64_intdigest(word[-3:]) % ENDINGS)
        return slot


def word_id(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


def _token_batches(batch: pa.RecordBatch, most: int = 12_000_000) -> Iterator[tuple[list[int], list[np.ndarray], _Words]]:
    """Row numbers and word numbers of the texts, in groups of about ``most`` characters."""
    rows, found, size, words = [], [], 0, _Words()
    for i, text in enumerate(batch.column("text").to_pylist()):
        parts = (text or "").encode().lower().split()
        parts.append(END)
        rows.append(i)
        found.append(np.fromiter(map(words.__getitem__, parts), np.int32, len(parts)))
        size += len(text or "")
        if size > most:
            yield rows, found, words
            rows, found, size, words = [], [], 0, _Words()
    if rows:
        yield rows, found, words


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each word (``id``) with its ``ending`` class; column ``text``."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, found, words in _token_batches(batch, 16_000_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(words.ids)), pa.array(np.array(words.endings)),
                     pa.array(np.bincount(np.concatenate(found), minlength=len(words)))], names=["id", "ending", "n"])

    return docs.select("text").mapInArrow(count, "id bigint, ending int, n bigint") \
        .groupBy("id").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Counts of frequent words, sorted by id, and totals per class."""

    ids: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray

    @property
    def tokens(self) -> int:
        return int(self.class_tokens.sum())

    @property
    def size(self) -> int:
        return int(self.class_words.sum())

    def look_up(self, words: _Words) -> tuple[np.ndarray, np.ndarray]:
        """Class and count of numbered words; the count is -1 where the word isn't in the table."""
        ids, classes = np.array(words.ids), np.array(words.endings, np.int64)
        if not len(self.ids):
            return classes, np.full(len(ids), -1)
        at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        known = self.ids[at] == ids
        return np.where(known, self.classes[at], classes), np.where(known, self.counts[at], -1)


def vocabulary(counts: DataFrame, frequent: int = 200_000) -> Vocabulary:
    """The most frequent words of ``counts``, at most ``frequent``, and totals over all words."""
    table = most_frequent(counts, "n", frequent)[0].toPandas().sort_values(["n", "id"], ascending=[False, True], ignore_index=True)
    classes = table["ending"].to_numpy(np.int64)
    classes[:TOP] = np.arange(min(TOP, len(table)))
    totals = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()
    tokens, words = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    for row in totals:
        tokens[row["ending"]], words[row["ending"]] = row["n"], row["words"]
    top = table[:TOP]
    np.subtract.at(tokens, top["ending"].to_numpy(), top["n"].to_numpy())
    np.subtract.at(words, top["ending"].to_numpy(), 1)
    tokens[:len(top)], words[:len(top)] = top["n"], 1
    order = np.argsort(table["id"].to_numpy())
    return Vocabulary(table["id"].to_numpy()[order], table["n"].to_numpy()[order], classes[order], tokens, words)


@dataclass
class HiddenMarkovModel:
    start: np.ndarray  # states
    resume: np.ndarray  # states: where a piece of a long document goes on
    move: np.ndarray  # states x states
    emit: np.ndarray  # classes x states

    @classmethod
    def random(cls, states: int, class_tokens: np.ndarray, seed: int = 11) -> HiddenMarkovModel:
        rng = np.random.default_rng(seed)
        emit = (class_tokens + 0.1)[:, None] * rng.uniform(0.5, 1.5, (CLASSES, states))
        move = np.full((states, states), 0.1 / states) + np.eye(states) * 0.9
        even = np.full(states, 1 / states)
        return cls(even, even, move, emit / emit.sum(0))

    def counts(self, pieces: list[np.ndarray], first: np.ndarray) -> np.ndarray:
        """Expected counts of the pieces, one row per class, then move, start and resume (Baum-Welch's E-step)."""
        states = len(self.start)
        out = np.zeros((CLASSES + states + 2, states))
        order = sorted(range(len(pieces)), key=lambda i: -len(pieces[i]))
        group: list[int] = []
        for k, i in enumerate(order):
            group.append(i)
            if len(group) * len(pieces[group[0]]) > 400_000 or k == len(order) - 1:
                self._add_counts([pieces[g] for g in group], first[group], out)
                group = []
        return out

    def _add_counts(self, pieces: list[np.ndarray], first: np.ndarray, out: np.ndarray) -> None:
        """Forward and backward pass over pieces side by side; counts are added up for all steps at once."""
        steps, live, symbols = _side_by_side(pieces)
        begins = np.concatenate([[0], np.cumsum(live)])  # where each step's rows begin in the arrays below
        symbols = symbols[np.arange(len(pieces)) < live[:, None]]
        local, states = self.emit[symbols], len(self.start)
        forward, scale = np.empty_like(local), np.empty((len(local), 1))
        here = np.where(first[:, None], self.start, self.resume)
        for t in range(steps):
            rows = slice(begins[t], begins[t + 1])
            here = (here[:live[t]] @ self.move if t else here) * local[rows]
            scale[rows] = size = here.sum(1, keepdims=True)
            here /= size
            forward[rows] = here
        local /= scale
        after, ahead = np.empty_like(local), np.empty_like(local)
        backward = np.ones((len(pieces), states))
        for t in range(steps - 1, -1, -1):
            rows = slice(begins[t], begins[t + 1])
            after[rows] = backward[:live[t]]
            ahead[rows] = now = backward[:live[t]] * local[rows]
            backward[:live[t]] = now @ self.move.T
        after *= forward
        for s in range(states):
            out[:CLASSES, s] += np.bincount(symbols, after[:, s], CLASSES)
        before = np.arange(live[0], len(local)) - np.repeat(live[:-1], live[1:])  # the same piece, one step earlier
        out[CLASSES:CLASSES + states] += forward[before].T @ ahead[live[0]:] * self.move
        out[-2] += after[:live[0]][first].sum(0)
        out[-1] += after[:live[0]].sum(0)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> HiddenMarkovModel:
        """The model that the expected counts make likeliest, slightly smoothed (the M-step)."""
        states = counts.shape[1]
        emit = counts[:CLASSES] + 0.01
        move = counts[CLASSES:CLASSES + states] + 0.1
        # Pieces of long documents resume with the overall share of each state.
        start, share = counts[-2] + 0.1, counts[:CLASSES].sum(0) + 0.1
        return cls(start / start.sum(), share / share.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))

    def log10_likelihood(self, documents: list[np.ndarray]) -> np.ndarray:
        """Exact log10 probability of each class sequence, by the scaled forward recursion.

        Documents run side by side, in groups of similar length. Only the longest
        are cut into pieces that run side by side from every state.
        """
        total = np.zeros(len(documents))
        order = sorted((i for i, d in enumerate(documents) if len(d) <= _LONGEST), key=lambda i: -len(documents[i]))
        while order:
            size = max(1, min(1000, 2_000_000 // len(documents[order[0]])))
            part, order = order[:size], order[size:]
            runs, logs = self._run([documents[i] for i in part], self.start[None, None])
            total[part] = logs[:, 0] + np.log10(runs[:, 0].sum(1))
        for i in (i for i, d in enumerate(documents) if len(d) > _LONGEST):
            cuts = [documents[i][k:k + _PIECE] for k in range(0, len(documents[i]), _PIECE)]
            # From state r before the piece; the first piece starts from the start distribution instead.
            for at in range(0, len(cuts), 256):
                runs, logs = self._run(cuts[at:at + 256], self.move[None])
                if at == 0:
                    run, log = self._run(cuts[:1], self.start[None, None])
                    state, total[i] = run[0, 0], log[0, 0]
                for run, log in zip(runs[not at:], logs[not at:], strict=True):
                    top = log.max()
                    state = (state * 10 ** (log - top)) @ run
                    total[i] += top + np.log10(state.sum())
                    state = state / state.sum()
        return total

    def _run(self, pieces: list[np.ndarray], begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scaled state weights after each piece (pieces, begins, states) and their log10 scales."""
        steps, live, symbols = _side_by_side(pieces)
        state = np.repeat(begin, len(pieces), 0)
        logs = np.zeros(state.shape[:2])
        for t in range(steps):
            n = live[t]
            here = state[:n] @ self.move if t else state[:n]
            here = here * self.emit[symbols[t, :n]][:, None]
            size = here.sum(-1, keepdims=True)
            state[:n] = here / size
            logs[:n] += np.log10(size[..., 0])
        return state, logs


def _side_by_side(pieces: list[np.ndarray]) -> tuple[int, np.ndarray, np.ndarray]:
    """Steps, pieces still running at each step, and symbols (steps, pieces); pieces come longest first."""
    lengths = np.array([len(p) for p in pieces])
    symbols = np.zeros((lengths[0], len(pieces)), np.int64)
    for i, p in enumerate(pieces):
        symbols[:len(p), i] = p
    return int(lengths[0]), (np.arange(lengths[0])[:, None] < lengths).sum(1), symbols


def _pieces(documents: Iterable[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    pieces, first = [], []
    for d in documents:
        for k in range(0, len(d), _LONGEST):
            pieces.append(d[k:k + _LONGEST])
            first.append(k == 0)
    return pieces, np.array(first, bool)


def expected_counts(docs: DataFrame, words: Vocabulary, model: HiddenMarkovModel) -> np.ndarray:
    """Baum-Welch counts of all documents, summed over the partitions."""
    states = len(model.start)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES + states + 2, states))
        for batch in batches:
            for _, found, numbered in _token_batches(batch):
                classes, _ = words.look_up(numbered)
                total += model.counts(*_pieces(classes[f] for f in found))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, total.T)],
                                         names=["row", *[f"s{k}" for k in range(states)]])

    sums = docs.select("text").mapInArrow(count, "row bigint, " + ", ".join(f"s{k} double" for k in range(states))) \
        .groupBy("row").agg(*[F.sum(f"s{k}").alias(f"s{k}") for k in range(states)]).toPandas()
    total = np.zeros((CLASSES + states + 2, states))
    total[sums["row"]] = sums.drop(columns="row")
    return total


def train(docs: DataFrame, words: Vocabulary, states: int = 8, sample_rows: int = 1000, warm_up: int = 25,
          rounds: int = 2) -> HiddenMarkovModel:
    """Baum-Welch: ``warm_up`` rounds on a bounded sample of the texts, then ``rounds`` over all of them."""
    model = HiddenMarkovModel.random(states, words.class_tokens)
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = docs.join(F.broadcast(chosen), "doc_id").select("text")

    def classes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, found, numbered in _token_batches(batch):
                known, _ = words.look_up(numbered)
                yield pa.RecordBatch.from_pydict({"classes": [known[f].astype(np.int16).tobytes() for f in found]})

    documents = sorted(bytes(r[0]) for r in sample.mapInArrow(classes, "classes binary").collect())
    pieces, first = _pieces(np.frombuffer(d, np.int16).astype(np.int64) for d in documents)
    for _ in range(warm_up if pieces else 0):
        model = HiddenMarkovModel.from_counts(model.counts(pieces, first))
    for _ in range(rounds):
        model = HiddenMarkovModel.from_counts(expected_counts(docs, words, model))
    return model


def score_documents(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text",
                    trainer: Callable[[DataFrame, Vocabulary], HiddenMarkovModel] = train) -> DataFrame:
    """Log10 probability of every document under a model of those where ``learns`` holds.

    Returns a row per document: id, ``learned``, ``n_tokens`` (words and one
    end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (word frequencies with add-one smoothing) and ``score`` (the
    hidden Markov model).

    A null or empty text is the end token alone. Repeated rows each get a row.
    Without training documents every token is unknown.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "language-model")
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(learns, F.lit(False)).alias("learned"))
    learning = docs.where("learned")
    count_words(learning).write.parquet(f"{folder}/counts")
    counts = spark.read.schema("id bigint, ending int, n bigint").parquet(f"{folder}/counts")
    words = vocabulary(counts)
    model = trainer(learning, words)
    # log10 of a word's share of its class is log10(count + 1) minus this.
    class_size = np.log10(words.class_tokens + words.class_words + 1)
    all_size = float(np.log10(words.tokens + words.size + 1))

    def partly(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, found, numbered in _token_batches(batch):
                classes, seen = words.look_up(numbered)
                ids, logs = np.array(numbered.ids), np.log10(np.maximum(seen, 0) + 1)
                rare = [f[seen[f] < 0] for f in found]
                chains = model.log10_likelihood([classes[f] for f in found])
                picked = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([
                    picked.column("doc_id"), picked.column("learned"), pa.array([len(f) for f in found], pa.int64()),
                    pa.array([len(f) - len(r) for f, r in zip(found, rare, strict=True)], pa.int64()),
                    pa.array([float(logs[f].sum()) for f in found]),
                    pa.array([float(c - class_size[classes[f]].sum()) for c, f in zip(chains, found, strict=True)]),
                    pa.array([ids[r] for r in rare], pa.list_(pa.int64()))],
                    names=["doc_id", "learned", "n_tokens", "n_frequent", "logs", "chain", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    docs.mapInArrow(partly, f"doc_id {kind}, learned boolean, n_tokens bigint, n_frequent bigint, logs double, "
                            "chain double, rare array<bigint>") \
        .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/partly")
    scored = spark.read.parquet(f"{folder}/partly")
    rare = scored.select("row", F.explode("rare").alias("id")).join(counts.select("id", "n"), "id") \
        .groupBy("row").agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("doc_id").alias(id_col), "learned", "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(words.tokens).cast("bigint").alias("train_tokens"),
        (logs - F.col("n_tokens") * all_size).alias("base_score"), (logs + F.col("chain")).alias("score"))

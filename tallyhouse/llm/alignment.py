"""Aligning the tokens of two tokenizers over the same bytes.

A tokenizer's cut of a text is an incidence matrix: one row per token, one
column per byte, stored as compressed sparse rows. The product of one matrix
with the other's transpose, row by row (Gustavson's way: every byte of a token
adds that byte's row of the other matrix), counts the bytes that two tokens
share, so its entries are the links between overlapping tokens. Bytes at which
tokens of both sides end cut the text into groups; the product of the matrices
of tokens by groups links all tokens that stand in one group.

``align_documents`` aligns every document and says how usual its links are in
the whole corpus. Documents per pair of token ids are counted by a distributed
aggregate. The most frequent pairs, up to a fixed number, are sent to the tasks;
the others are rare by then and meet their documents in a join without hot keys.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import SPLIT_PATTERN
from tallyhouse.llm.pieces import Vocabulary, codec_in_task
from tallyhouse.llm.text import fingerprint, map_texts, most_frequent, once_per_process
from tallyhouse.session import work_dir

BLOCK_BYTES = 1 << 19  # text is multiplied in blocks of whole groups of about this size


@dataclass(frozen=True)
class Rows:
    """A sparse matrix of ones by rows: row i has ones at ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    @staticmethod
    def of_intervals(ends: np.ndarray) -> Rows:
        """Tokens by bytes: row i covers the bytes from the end of row i - 1 to ``ends[i]``."""
        size = int(ends[-1]) if len(ends) else 0
        return Rows(np.concatenate([[0], ends]), np.arange(size), size)

    @staticmethod
    def of_labels(labels: np.ndarray, width: int) -> Rows:
        """One one in each row, at its label."""
        return Rows(np.arange(len(labels) + 1), labels, width)

    def transposed(self) -> Rows:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        order = np.argsort(self.columns, kind="stable")
        counts = np.bincount(self.columns, minlength=self.width)
        return Rows(np.concatenate([[0], np.cumsum(counts)]), rows[order], len(self.starts) - 1)

    def times(self, other: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, column and value of the product's entries, in that order."""
        counts = np.diff(other.starts)[self.columns]  # each one of a row adds a whole row of the other matrix
        row = np.repeat(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), counts)
        place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts - other.starts[self.columns], counts)
        key = row * other.width + other.columns[place]
        if np.any(key[1:] < key[:-1]):
            key.sort()
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.arange(0)
        value = np.diff(np.append(first, len(key)))
        return key[first] // max(other.width, 1), key[first] % max(other.width, 1), value


@dataclass(frozen=True)
class Alignment:
    """``cuts``: byte offsets at which both sides end a token. ``links``: rows of token a, token b, shared bytes.

    ``a_group`` and ``b_group`` give each token's group.
    """

    cuts: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    links: np.ndarray

    def group_links(self) -> np.ndarray:
        """Rows of token a and token b for all tokens that share a group."""
        groups = len(self.cuts)
        a, b, _ = Rows.of_labels(self.a_group, groups).times(Rows.of_labels(self.b_group, groups).transposed())
        return np.stack([a, b], axis=1)

    def n_group_links(self) -> int:
        groups = len(self.cuts)
        return int((np.bincount(self.a_group, minlength=groups) * np.bincount(self.b_group, minlength=groups)).sum())


def align(a_lengths: np.ndarray, b_lengths: np.ndarray, block: int = BLOCK_BYTES) -> Alignment:
    """Align two cuts of the same bytes, given the byte lengths of their tokens (none is empty)."""
    a_ends, b_ends = np.cumsum(a_lengths), np.cumsum(b_lengths)
    if (a_ends[-1:] != b_ends[-1:]).any() or len(a_ends[:1]) != len(b_ends[:1]):
        raise ValueError("the two sides cover different numbers of bytes")
    cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
    a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
    links, start, a_from, b_from = [], 0, 0, 0
    while start < (cuts[-1] if len(cuts) else 0):
        stop = cuts[min(np.searchsorted(cuts, start + block), len(cuts) - 1)]
        a_to, b_to = np.searchsorted(a_ends, stop) + 1, np.searchsorted(b_ends, stop) + 1
        a, b, shared = Rows.of_intervals(a_ends[a_from:a_to] - start).times(
            Rows.of_intervals(b_ends[b_from:b_to] - start).transposed())
        links.append(np.stack([a + a_from, b + b_from, shared], axis=1))
        start, a_from, b_from = stop, a_to, b_to
    return Alignment(cuts, a_group, b_group, np.concatenate(links) if links else np.zeros((0, 3), dtype=np.int64))


@dataclass(frozen=True)
class ByteVocabulary:
    """A byte-level vocabulary whose ids are merge ranks: the bytes of each token by id."""

    tokens: tuple[bytes, ...]


def load_byte_vocabulary(path: str) -> ByteVocabulary:
    """Read a tokenizer file; only byte-level ones that merge in the order of their ids are accepted."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    # Byte-level files write printable bytes as themselves and the others as characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    vocabulary = model["vocab"]
    merged = [vocabulary["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
    single = {i for token, i in vocabulary.items() if len(token) == 1}
    if merged != sorted(merged) or single | set(merged) != set(range(len(merged) + len(single))):
        raise ValueError(f"{path}: merges aren't in the order of their ids")
    ordered = sorted((i, token) for token, i in vocabulary.items() if i in single or i > max(single))
    return ByteVocabulary(tuple(bytes(byte_of[c] for c in token) for _, token in ordered[:len(merged) + len(single)]))


def _names(vocabulary_size: int, inner: str, last: str) -> list[str]:
    """Decimal ids followed by a mark: two entries an id, one within a group's side and one at its end."""
    return [f"{i}{mark}" for i in range(vocabulary_size) for mark in (inner, last)]


def _listed_groups(a: np.ndarray, b: np.ndarray, found: Alignment, names: list[str], b_names: int) -> str:
    """All groups as ``a1,a2|b1;a3|b2,b3``: ids of the one side, then of the other."""
    groups = len(found.cuts)
    a_count, b_count = np.bincount(found.a_group, minlength=groups), np.bincount(found.b_group, minlength=groups)
    entries = np.empty(len(a) + len(b), dtype=np.int64)
    a_ends, b_ends = np.cumsum(a_count), np.cumsum(b_count)
    a_last, b_last = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
    a_last[a_ends - 1], b_last[b_ends - 1] = 1, 1
    entries[np.arange(len(a)) + (b_ends - b_count)[found.a_group]] = 2 * a + a_last
    entries[np.arange(len(b)) + a_ends[found.b_group]] = b_names + 2 * b + b_last
    return "".join(map(names.__getitem__, entries.tolist()))[:-1]


ALIGNED = ("n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_group_links bigint, groups_sha256 string, "
           "pairs array<bigint>, times array<int>")


def _aligner(a_side: ByteVocabulary, b_side: Vocabulary):
    """A function for tasks that maps a text to the values of ``ALIGNED``."""
    key, pieces = ("byte tokens", fingerprint(a_side)), codec_in_task(b_side)

    def start():
        encoder = once_per_process(key, lambda: tiktoken.Encoding(
            "byte tokens", pat_str=SPLIT_PATTERN, special_tokens={},
            mergeable_ranks={token: i for i, token in enumerate(a_side.tokens)}))
        codec = pieces()
        a_sizes = np.array([len(token) for token in a_side.tokens])
        b_sizes = np.array([len(surface) for surface in codec.surfaces])
        b_names = 2 * len(a_side.tokens)
        names = _names(len(a_side.tokens), ",", "|") + _names(len(b_sizes), ",", ";")

        def one(text: str) -> tuple:
            whole = (" " + text).encode() if text else b""
            a = np.array(encoder.encode_ordinary(" " + text) if text else [], dtype=np.int64)
            b = np.frombuffer(codec.encode_packed(text), "<u4").astype(np.int64)
            if not text or b"".join(map(a_side.tokens.__getitem__, a.tolist())) != whole \
                    or b"".join(map(codec.surfaces.__getitem__, b.tolist())) != whole:
                return 0, 0, 0, 0, 0, "", [], []
            found = align(a_sizes[a], b_sizes[b])
            pairs, times = np.unique((a[found.links[:, 0]] << 32) | b[found.links[:, 1]], return_counts=True)
            listed = _listed_groups(a, b, found, names, b_names)
            return (len(a), len(b), len(found.cuts), len(found.links), found.n_group_links(),
                    hashlib.sha256(listed.encode()).hexdigest(), pairs, times.astype(np.int32))
        return one

    return start


def align_documents(docs: DataFrame, a_side: ByteVocabulary, b_side: Vocabulary, sent: int = 1_000_000) -> DataFrame:
    """Align both tokenizers' tokens in each document, with the corpus-wide usage of its links.

    The columns ``doc_id`` and ``text`` are read. The byte-level side encodes a
    space and the text; the piece side puts that space itself. Texts that are
    null or empty, or that a side doesn't restore, have no tokens. A link's count
    is the number of documents (rows) in which its two ids are linked anywhere;
    ``n_best`` are the links whose count no other link of the same first id
    exceeds, and ``count_sum`` sums the counts over all links. ``sent`` bounds the
    pairs that are sent to every task; it doesn't change the result.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "alignment")
    map_texts(docs.select("doc_id", "text"), "text", ALIGNED, _aligner(a_side, b_side)) \
        .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/aligned")
    aligned = spark.read.parquet(f"{folder}/aligned")
    aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("count")) \
        .write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    # One row per token id of the first side.
    top = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("count").alias("count")).toPandas()
    highest = np.zeros(len(a_side.tokens), dtype=np.int64)
    highest[top["a"]] = top["count"]
    frequent, least = most_frequent(counts, "count", sent)
    frequent = frequent.toPandas().sort_values("pair")
    keys, usage = frequent["pair"].to_numpy(np.int64), frequent["count"].to_numpy(np.int64)
    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    names = [*kept, "best", "sum", "rare", "rare_times"]
    schema = ", ".join([f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in kept]
                       + ["best bigint, sum bigint, rare array<bigint>, rare_times array<int>"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times = batch.column("pairs"), batch.column("times")
            rows = np.repeat(np.arange(batch.num_rows), np.diff(pairs.offsets.to_numpy()))
            pair, n = pairs.flatten().to_numpy(), times.flatten().to_numpy()
            place = np.minimum(np.searchsorted(keys, pair), max(len(keys) - 1, 0))
            known = keys[place] == pair if len(keys) else np.zeros(len(pair), dtype=bool)
            count = np.where(known, usage[place], 0) if len(keys) else np.zeros(len(pair), dtype=np.int64)
            best = known & (count == highest[pair >> 32])
            sums = [np.bincount(rows, weights=w, minlength=batch.num_rows).astype(np.int64) for w in (n * best, n * count)]
            rest = np.concatenate([[0], np.cumsum(np.bincount(rows[~known], minlength=batch.num_rows))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array(s) for s in sums]
                + [pa.ListArray.from_arrays(rest, pa.array(pair[~known])), pa.ListArray.from_arrays(rest, pa.array(n[~known]))],
                names=names)

    aligned.mapInArrow(look_up, schema).write.parquet(f"{folder}/known")
    known = spark.read.parquet(f"{folder}/known")
    bests = spark.createDataFrame(top.astype("int64"), "a bigint, highest bigint")
    rare = known.select("row", F.inline(F.arrays_zip("rare", "rare_times"))).toDF("row", "pair", "n")
    added = rare.join(counts.where(F.col("count") < least), "pair") \
        .join(F.broadcast(bests), F.shiftright("pair", 32) == F.col("a")) \
        .groupBy("row").agg(F.sum(F.when(F.col("count") == F.col("highest"), F.col("n")).otherwise(0)).alias("more_best"),
                            F.sum(F.col("n") * F.col("count")).alias("more_sum"))
    return known.join(added, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"), "groups_sha256", "n_group_links")

"""Benchmark decontamination with a positional inverted index.

``build_index`` stores where each term occurs. Every batch of documents forms
a segment whose documents lie one after another on one line of places, with an
empty place between them, so a phrase never reaches into the next document. A
segment keeps one row per term with its places in order, and one directory row
with its documents. No posting list spans segments, so no frequent term ends
up in one task.

``find_windows`` looks up every window of consecutive benchmark words in each
segment. The list of the window's rarest term gives the possible starts; the
lists of the other terms, shifted by their offsets, are intersected with it
from rare to frequent. What is left are exact phrase matches. The same lists
also answer the looser question whether all terms stand close together in any
order.

Test items are read in blocks of bounded size and every block is matched
against the whole index, so neither the driver nor a task holds a large test
set at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import work_dir

# Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

INDEX_SCHEMA = "segment bigint, term binary, places array<int>, doc_ids array<bigint>"


def words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and non-ASCII characters, A-Z lower-cased, as UTF-8."""
    return (text or "").encode().translate(_FOLD).split()


def build_index(docs: DataFrame, terms: frozenset[bytes] | None = None, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Postings of ``docs``: per segment one row for each term and one directory row (null term).

    ``terms`` limits the index to these terms; None keeps all. The directory's
    ``places`` are the documents' first places and the end of the last one.
    """
    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            starts, place, known = [], 0, defaultdict(int)
            if terms is None:
                known.default_factory = known.__len__
            else:
                known = dict(zip(terms, range(len(terms)), strict=True))
            ids, places = [], []
            for text in batch.column(text_col).to_pylist():
                starts.append(place)
                found = words(text)
                numbers = np.fromiter(map(known.__getitem__, found) if terms is None else
                                      (known.get(w, -1) for w in found), np.int32, len(found))
                here = np.flatnonzero(numbers >= 0)
                ids.append(numbers[here])
                places.append((here + place).astype(np.int32))
                place += len(found) + 1
            starts.append(place)
            ids, places = np.concatenate(ids), np.concatenate(places)
            order = np.argsort(ids, kind="stable")
            ids, places = ids[order], places[order]
            firsts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]]) if len(ids) else np.zeros(0, np.int64)
            names = list(known)
            n = len(firsts)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(n + 1, segment)),
                pa.array([names[i] for i in ids[firsts]] + [None], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.r_[firsts, len(places), len(places) + len(starts)], pa.int32()),
                                         pa.array(np.r_[places, np.array(starts, np.int32)])),
                pa.array([None] * n + [batch.column(id_col).to_pylist()], pa.list_(pa.int64())),
            ], names=["segment", "term", "places", "doc_ids"])
            segment += 1

    return docs.select(F.col(id_col).cast("bigint").alias(id_col), text_col).mapInArrow(index, INDEX_SCHEMA)


def windows(item_words: list[bytes], width: int) -> list[tuple[bytes, ...]]:
    """All runs of ``width`` words; an item with fewer words, but not none, is one window."""
    if not item_words:
        return []
    return [tuple(item_words[i:i + width]) for i in range(max(1, len(item_words) - width + 1))]


def phrase_starts(window: tuple[bytes, ...], lists: dict[bytes, np.ndarray]) -> np.ndarray:
    """Places where the window's words follow one another, found from its rarest term outwards."""
    if any(term not in lists for term in window):
        return np.zeros(0, np.int32)
    rare_first = sorted(range(len(window)), key=lambda k: len(lists[window[k]]))
    starts = lists[window[rare_first[0]]] - rare_first[0]
    for k in rare_first[1:]:
        if not len(starts):
            break
        there = lists[window[k]]
        at = np.searchsorted(there, starts + k)
        starts = starts[there[np.minimum(at, len(there) - 1)] == starts + k]
    return starts


def near_places(window: tuple[bytes, ...], lists: dict[bytes, np.ndarray], slop: int) -> np.ndarray:
    """Places of the rarest term with every other term of the window at most ``slop`` places away."""
    terms = sorted(set(window), key=lambda term: len(lists.get(term, ())))
    places = lists.get(terms[0], np.zeros(0, np.int32))
    for term in terms[1:]:
        if not len(places):
            break
        there = lists[term]
        at = np.searchsorted(there, places - slop)
        places = places[(at < len(there)) & (there[np.minimum(at, len(there) - 1)] - places <= slop)]
    return places


def find_windows(index: DataFrame, items: dict[tuple[bytes, ...], list[str]], slop: int) -> DataFrame:
    """Match windows (mapped to the ids of their items) against every segment.

    Returns a row per indexed document: ``segment``, ``slot`` (its position in
    the segment), ``doc_id``, ``n_words``, ``spans`` (merged [start, end) word
    ranges inside matches, flattened), ``item_ids`` and ``near_item_ids``.
    """
    vocabulary = {term for window in items for term in window}

    def match(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        directory = rows[rows["term"].isna()].iloc[0]
        starts, doc_ids = np.asarray(directory["places"]), directory["doc_ids"]
        lists = {bytes(t): np.asarray(p) for t, p in zip(rows["term"], rows["places"], strict=True)
                 if t is not None and bytes(t) in vocabulary}
        n = len(starts) - 1
        ends: list[list[tuple[int, int]]] = [[] for _ in range(n)]
        exact: list[set[str]] = [set() for _ in range(n)]
        near: list[set[str]] = [set() for _ in range(n)]
        for window, ids in items.items():
            if any(term not in lists for term in window):
                continue
            found = phrase_starts(window, lists)
            for place, doc in zip(found.tolist(), (np.searchsorted(starts, found, "right") - 1).tolist(), strict=True):
                ends[doc].append((place - int(starts[doc]), place - int(starts[doc]) + len(window)))
                exact[doc].update(ids)
            for doc in set((np.searchsorted(starts, near_places(window, lists, slop), "right") - 1).tolist()):
                near[doc].update(ids)
        return pd.DataFrame({
            "segment": np.full(n, key[0]), "slot": np.arange(n), "doc_id": pd.Series(list(doc_ids), dtype="Int64"),
            "n_words": np.diff(starts) - 1, "spans": [merge_spans(e) for e in ends],
            "item_ids": [sorted(e) for e in exact], "near_item_ids": [sorted(e) for e in near]})

    return index.groupBy("segment").applyInPandas(
        match, "segment bigint, slot int, doc_id bigint, n_words bigint, spans array<int>, "
               "item_ids array<string>, near_item_ids array<string>")


def merge_spans(spans: list[tuple[int, int]]) -> list[int]:
    out: list[int] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def _blocks(items: DataFrame, item_id: str, text_col: str, width: int, most: int) -> Iterator[dict]:
    """Windows of the items, in blocks of about ``most`` words."""
    block: dict[tuple[bytes, ...], list[str]] = defaultdict(list)
    size = 0
    for row in items.select(F.col(item_id).cast("string"), text_col).toLocalIterator():
        for window in windows(words(row[1]), width):
            block[window].append(row[0] or "")
            size += len(window)
        if size >= most:
            yield dict(block)
            block, size = defaultdict(list), 0
    if block:
        yield dict(block)


def decontaminate(docs: DataFrame, items: DataFrame, width: int = 13, percent: int = 5, slop: int = 26,
                  block_words: int = 2_000_000, id_col: str = "doc_id", text_col: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """How much of each document repeats the test items, and which ones.

    A document word is hit if it lies inside an occurrence of any ``width``
    consecutive words of an item; a document is contaminated when at least
    ``percent`` percent of its words are hit. ``block_words`` bounds what is
    held of the test set at once. Returns doc_id, n_words, n_hit, n_items,
    item_ids (sorted as strings), near_item_ids (all terms of a window within
    ``slop`` places of its rarest one, in any order) and contaminated.

    A null or empty text has no words and is clean. A repeated document keeps
    its rows, each judged alone. Items without words match nothing; a null
    item id counts as an empty one.
    """
    blocks = _blocks(items, item_id, item_text, width, block_words)
    first = next(blocks, {})
    second = next(blocks, None)
    # One block: index only its terms. More: one index of all terms serves every block.
    terms = frozenset(term for window in first for term in window) if second is None else None
    folder = work_dir(docs.sparkSession, "phrase-index")
    build_index(docs, terms, id_col, text_col).write.parquet(folder)
    index = docs.sparkSession.read.schema(INDEX_SCHEMA).parquet(folder)
    found = find_windows(index, first, slop)
    if second is not None:
        for block in (second, *blocks):
            found = found.unionByName(find_windows(index, block, slop))
        found = found.groupBy("segment", "slot").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
            F.udf(_union_spans, "array<int>")(F.collect_list("spans")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("near_item_ids")))).alias("near_item_ids"))
    # Spans are [start, end, start, end, ...]: ends minus starts is the number of hit words.
    n_hit = F.aggregate("spans", F.struct(F.lit(0).cast("bigint").alias("sum"), F.lit(-1).alias("sign")),
                        lambda acc, x: F.struct((acc["sum"] + acc["sign"] * x).alias("sum"),
                                                (-acc["sign"]).alias("sign")), lambda acc: acc["sum"])
    return found.withColumn("n_hit", n_hit).select(
        F.col("doc_id").alias(id_col), "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        "item_ids", "near_item_ids",
        ((F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * percent)).alias("contaminated"))


def _union_spans(lists: list[list[int]]) -> list[int]:
    return merge_spans([pair for spans in lists for pair in zip(spans[::2], spans[1::2], strict=True)])

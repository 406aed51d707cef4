"""Finding texts that repeat themselves: runs of words with a short period.

A run is a stretch of words in which each word equals the one ``period`` words
before it, at least ``repeats`` periods and ``shortest`` words long, and as
long as it can be. Its period is the smallest that holds.

Runs are found by seeds and extension. Within a run of period q, words q apart
agree over a stretch of at least 2q words, so that stretch holds a whole block
of K words that starts at a multiple of K, for any K up to q. Blocks of 8 words
serve periods under 16, blocks of 16 words periods from 16 to 31, and so on.
Equal blocks are found by sorting hashes; each pair whose distance is a period
to be served is a seed, which is compared word by word and extended both ways
along its diagonal. A table of how far each distance has been followed skips
seeds on a stretch that is known already, and seeds within a known run of a
shorter period are skipped because they can only find multiples of it. So even
a text of one word repeated a million times takes n log n steps.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BLOCK = 8  # words in the smallest block
MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd constant that spreads hashes


def _agree(codes: np.ndarray, left: int, right: int, step: int) -> int:
    """How many words agree from ``left`` and ``right`` on, going forward (1) or backward (-1)."""
    most = len(codes) - right if step > 0 else left + 1
    found, width = 0, 32
    while found < most:
        width = min(width, most - found)
        if step > 0:
            a, b = codes[left + found:left + found + width], codes[right + found:right + found + width]
        else:
            a = codes[left - found - width + 1:left - found + 1][::-1]
            b = codes[right - found - width + 1:right - found + 1][::-1]
        differ = np.flatnonzero(a != b)
        if differ.size:
            return found + int(differ[0])
        found += width
        width *= 2
    return found


def find_runs(words: list[str], repeats: int = 3, shortest: int = 24) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), ordered by start and period.

    ``repeats`` is 3 or more and ``shortest`` 24 or more, which the seeds rely on.
    """
    if repeats < 3 or shortest < 3 * BLOCK:
        raise ValueError("runs of fewer than 3 repeats or 24 words can't be found by these seeds")
    n = len(words)
    numbers: dict[str, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    runs: list[tuple[int, int, int]] = []
    if n - len(numbers) < shortest - shortest // repeats:
        return runs  # too few repeated words for any run
    # hashes[i] is a hash of the ``size`` words from i on.
    hashes, size = codes.astype(np.uint64) * MIX + MIX, 1
    while size < BLOCK or 2 * size * repeats <= n:
        hashes = (hashes[:-size] ^ (hashes[:-size] >> np.uint64(29))) * MIX + hashes[size:]
        size *= 2
        if size < BLOCK:
            continue
        starts, lags = _seeds(hashes, size)
        if starts is None:
            break  # no block occurs twice, so no longer one does
        if runs:
            # reach[i]: how far the runs go that start at i or before it.
            reach = np.zeros(n, dtype=np.int64)
            ends = np.array([(start, start + length) for start, length, _ in runs])
            np.maximum.at(reach, ends[:, 0], ends[:, 1])
            outside = np.maximum.accumulate(reach)[starts] < starts + size + lags
            starts, lags = starts[outside], lags[outside]
        runs += _extend(codes, starts, lags, repeats, shortest)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _seeds(hashes: np.ndarray, size: int) -> tuple[np.ndarray | None, np.ndarray | None]:
    """Places of blocks at multiples of ``size`` that come again, and the distances, or None if no block does.

    Distances go from ``size`` to below twice of it; the smallest blocks serve those below it as well.
    """
    order = np.argsort(hashes, kind="stable")
    new = np.ones(len(order), dtype=bool)
    new[1:] = hashes[order[1:]] != hashes[order[:-1]]
    if new.all():
        return None, None
    # Keys ascend by group of equal blocks and, within it, by position.
    base = np.cumsum(new) * np.int64(len(order) + 2 * size)
    keys = base + order
    group = np.empty_like(base)
    group[order] = base
    anchors = np.arange(0, len(order), size)
    first = np.searchsorted(keys, group[anchors] + anchors + (1 if size == BLOCK else size))
    counts = np.searchsorted(keys, group[anchors] + anchors + 2 * size) - first
    places = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
    starts = np.repeat(anchors, counts)
    return starts, order[places] - starts


def _extend(codes: np.ndarray, starts: np.ndarray, lags: np.ndarray, repeats: int,
            shortest: int) -> list[tuple[int, int, int]]:
    """The runs that hold a seed: words from ``starts`` that come again ``lags`` words later."""
    followed: dict[int, int] = {}  # by distance: up to where its diagonal has been compared
    found = []
    for k in np.argsort(starts, kind="stable"):
        at, lag = int(starts[k]), int(lags[k])
        if at < followed.get(lag, 0):
            continue
        ahead = _agree(codes, at, at + lag, 1)
        followed[lag] = at + ahead
        start = at - _agree(codes, at - 1, at + lag - 1, -1)
        length = at + ahead + lag - start
        if length >= max(shortest, repeats * lag) and _is_smallest(codes[start:start + length], lag):
            found.append((start, length, lag))
    return found


def _is_smallest(stretch: np.ndarray, period: int) -> bool:
    """Whether no shorter period holds; in three periods or more, a shorter one divides this one."""
    left, divisor = period, 2
    while left > 1:
        if divisor * divisor > left:
            divisor = left
        if left % divisor:
            divisor += 1
            continue
        while left % divisor == 0:
            left //= divisor
        shorter = period // divisor
        if np.array_equal(stretch[:period], stretch[shorter:shorter + period]):
            return False
    return True


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """The words that no run holds after its first period."""
    if not runs:
        return words
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def collapse_runs(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``runs`` (structs of start, length and period, in words) and ``collapsed``, the text without repeats.

    Words stand apart by single spaces in ``collapsed``. A null or empty text has
    no runs and collapses to an empty one. Columns of the same names are replaced;
    repeated rows stay repeated. Each text is read whole, on its own.
    """
    kept = [c for c in df.columns if c.lower() not in ("runs", "collapsed")]
    schema = ", ".join([f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept]
                       + ["runs array<struct<start:bigint,length:bigint,period:bigint>>", "collapsed string"])
    entry = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    place = [c.lower() for c in kept].index(text_col.lower())

    def run(batches):
        for batch in batches:
            found, texts = [], []
            for text in batch.column(place).to_pylist():
                words = WORD.findall(text or "")
                runs = find_runs(words)
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                texts.append(" ".join(without_repeats(words, runs)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, entry), pa.array(texts, pa.string())], names=[*kept, "runs", "collapsed"])

    return df.select(*[F.col(f"`{c}`") for c in kept]).mapInArrow(run, schema)


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Per document: how many runs, the one with the most repeats, and digests of all runs and of the collapsed text.

    Of runs that repeat equally often the first counts, then the one with the
    shorter period. ``exponent_milli`` is its length in periods, times 1000,
    rounded down. A text without runs has null there.
    """
    found = collapse_runs(docs.select("doc_id", "text"))
    best = F.aggregate(
        F.slice("runs", 2, F.greatest(F.size("runs") - 1, F.lit(0))), F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

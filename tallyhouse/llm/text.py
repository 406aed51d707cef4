"""Shared steps of the text operators: reading tables, folds and row-wise Arrow functions."""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
               "binary": pa.binary(), "boolean": pa.bool_(), "array<int>": pa.list_(pa.int32()),
               "array<bigint>": pa.list_(pa.int64())}

_BUILT: dict[Hashable, object] = {}


def once_per_process(key: Hashable, build: Callable[[], object], keep: int = 4) -> object:
    """What ``build`` returns, built once in each Python worker and found again by its later tasks.

    ``key`` must tell apart whatever ``build`` depends on. A worker keeps the
    last ``keep`` objects.
    """
    if key not in _BUILT:
        while len(_BUILT) >= keep:
            del _BUILT[next(iter(_BUILT))]
        _BUILT[key] = build()
    return _BUILT[key]


class Remembered(dict):
    """Results of ``make`` by their text; those not asked for lately are forgotten when ``trim`` finds too many."""

    def __init__(self, make: Callable[[str], object], most: int, longest: int = 32) -> None:
        super().__init__()
        self._make, self._most, self._longest = make, most, longest
        self._older: dict[str, object] = {}

    def __missing__(self, text: str) -> object:
        made = self._older.get(text)
        if made is None:
            made = self._make(text)
        if len(text) <= self._longest:
            self[text] = made
        return made

    def trim(self) -> None:
        if 2 * len(self) > self._most:
            self._older = dict(self)
            self.clear()


def fingerprint(value: object) -> str:
    """A digest that tells apart different plain values, such as vocabularies."""
    return hashlib.sha256(pickle.dumps(value)).hexdigest()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """CRC-32 of the id's decimal text modulo ``folds``; a null id counts as an empty text, so fold 0."""
    return (F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds).cast("int")


def map_texts(df: DataFrame, text_col: str, schema: str, score: Callable[[], Callable[[str], tuple]]) -> DataFrame:
    """Replace ``text_col`` by the columns of ``schema``, computed from each whole text.

    ``score`` is called once per task and returns the function that maps one
    text (a null text arrives as an empty one) to a tuple in schema order. A
    column of ``df`` that has the name of a new one, in any case, is replaced by it.
    """
    new = [part.split() for part in schema.split(",")]
    names = [c for c, _ in new]
    taken = {text_col.lower(), *(c.lower() for c in names)}
    kept = [c for c in df.columns if c.lower() not in taken]
    out = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_col}`").alias("_text"))
    full = ", ".join([f"`{c}` {out.schema[c].dataType.simpleString()}" for c in kept] + [schema])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = score()
        # Small parts bound what a worker holds at once.
        parts = (batch.slice(at, 1000) for batch in batches for at in range(0, batch.num_rows, 1000))
        for batch in parts:
            rows = [one(text or "") for text in batch.column(len(kept)).to_pylist()]
            if rows:
                columns = [pa.array(values, ARROW_TYPES[kind])
                           for (_, kind), values in zip(new, zip(*rows, strict=True), strict=True)]
                yield pa.RecordBatch.from_arrays(batch.columns[:len(kept)] + columns, names=kept + names)

    return out.mapInArrow(run, full)


def most_frequent(counts: DataFrame, count: str, most: int) -> tuple[DataFrame, int]:
    """The rows of ``counts`` with the largest values, at most ``most`` of them, and the least value they have.

    All rows down to that value are included, so every other row lies below it.
    The value comes from a small histogram with 64 steps for each power of two;
    no task has to sort its rows or send more than the chosen ones.
    """
    step = F.greatest(F.length(F.bin(count)) - 7, F.lit(0))
    low = F.expr(f"shiftleft(shiftright(`{count}`, _step), _step)")
    bins = counts.withColumn("_step", step).groupBy(low.alias("low")).agg(F.count(F.lit(1)).alias("rows")).collect()
    least, rows = (1 << 63) - 1, 0
    for low, size in sorted(bins, reverse=True):
        rows += size
        if rows > most:
            break
        least = low
    return counts.where(F.col(count) >= least), least


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, folds: int = 5) -> DataFrame:
    """At most ``rows`` labelled documents outside fold 0, as (text, label).

    The choice follows a hash of the id, so it is the same on every run and
    doesn't depend on the order of the tables. An id labelled twice counts
    once, with its larger label; of documents that share an id, the one with
    the smallest text counts.
    """
    chosen = (labels.where((fold("doc_id", folds) != 0) & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    # Bounded by ``rows``, whatever the size of the tables.
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return found.groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("text", "label")

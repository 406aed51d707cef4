"""N-gram Jaccard join as a blocked sparse matrix product.

Documents are the rows and word n-grams the columns of a 0/1 matrix A; the
overlaps of all documents are the entries of A times its transpose. Only
entries that can reach the threshold are ever computed:

* Equal rows are merged first, so copies cost nothing, however many there are.
* Of each row only its rarest columns enter the first product. Two rows with
  Jaccard similarity t share at least t times the larger size, so they must
  meet among the first ``size - ceil(t * size) + 1`` columns of a common order.
  Frequent columns come last in that order.
* Where two rows first meet, their sizes and the place of that column in each
  row bound the overlap from above. Folding every row into a short bit map
  bounds it again: bits in which two maps differ stand for columns that only
  one row has. That discards nearly all pairs before their full rows are fetched.
* A column with many documents is not expanded into pairs. Its rows are first
  compared with a few hub rows of that column, through which groups of near
  copies grow together. That is repeated with new hubs while it clearly shrinks
  the number of pairs in different components; only those that are left in
  the end are compared with each other.

The surviving entries are computed exactly, in batches, from the full rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.session import work_dir

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SMALL = 500_000  # rows of two numbers that may be broadcast
_BATCH = 2_500  # texts whose n-grams a task holds at once
# So many possible pairs for each row are looked through directly, which costs less than reading its text again.
_PAIRS_A_ROW = 500
# Besides its most typical row, a column's hubs are the rows whose numbers come first under these masks.
_HUB_MASKS = (0, 0x5555555555555555)


def ngram_row(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit column numbers of the text's word n-grams.

    A-Z are lower-cased and words are runs without ASCII white space. A text
    with fewer words than ``width`` has one n-gram, all its words.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))], np.uint64)
    numbers = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    columns = numbers[:len(words) - width + 1].copy()
    for k in range(1, width):
        columns *= _MIX
        columns += numbers[k:len(words) - width + 1 + k]
    columns ^= columns >> np.uint64(31)
    columns *= _MIX
    columns ^= columns >> np.uint64(29)
    return np.unique(columns)


def row_number(columns: np.ndarray) -> int:
    """64-bit number of a row, equal for equal sets of columns."""
    return xxhash.xxh3_64_intdigest(columns.tobytes()) - (1 << 63)


def bit_map(columns: np.ndarray) -> np.ndarray:
    """The row folded into a power of two of 64-bit words, with at least a bit a column.

    Each bit tells whether an odd number of columns falls there.
    """
    length = 1 << max(8, (len(columns) - 1).bit_length() if len(columns) else 0)
    odd = np.bincount((columns & np.uint64(length - 1)).astype(np.int64), minlength=length) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _differing_bits(a: str, b: str) -> Column:
    """In how many bits two maps differ; one twice as long as the other is folded once more."""
    words = F.least(F.size(a), F.size(b))
    xor = lambda x, y: F.coalesce(x, F.lit(0)).bitwiseXOR(F.coalesce(y, F.lit(0)))
    fold = lambda m: F.when(F.size(m) > words, F.zip_with(F.slice(m, 1, words), F.slice(m, words + 1, words), xor)).otherwise(F.col(m))
    return F.aggregate(F.zip_with(fold(a), fold(b), xor), F.lit(0), lambda n, word: n + F.bit_count(word))


def _map_rows(docs: DataFrame, schema: str, make, keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply ``make(list of texts, batch)`` to the batches of ``docs``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, _BATCH):
                batch = whole.slice(start, _BATCH)
                columns = make(batch.column("text").to_pylist(), batch)
                yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in keep} | columns)

    return docs.mapInArrow(run, schema)


def frequent_columns(docs: DataFrame, width: int, most: int = 100_000) -> dict[int, int]:
    """Document counts of n-grams that are frequent somewhere, the ``most`` most frequent ones.

    The counts only order columns, so leaving some out costs time, never a
    match. A batch reports n-grams of more than a thousandth of its documents.
    """
    def count(texts: list[str | None], _: pa.RecordBatch) -> dict:
        found = np.concatenate([ngram_row(t, width) for t in texts] or [np.zeros(0, np.uint64)])
        columns, counts = np.unique(found, return_counts=True)
        often = counts > max(4, len(texts) // 1000)
        return {"column": columns[often].view(np.int64), "n": counts[often]}

    rows = _map_rows(docs.select("text"), "column bigint, n bigint", count) \
        .groupBy("column").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "column").limit(most).collect()
    return {r["column"]: r["n"] for r in rows}


def build_rows(docs: DataFrame, width: int, percent: int, frequent: dict[int, int]) -> DataFrame:
    """Per document: ``doc_id``, ``row`` (number of its n-gram set), ``size``, ``bits`` and its sorted ``leading`` columns.

    A leading column is written as its place in the common order: the top byte
    grows with the column's frequency, the rest comes from its number.
    """
    known = np.sort(np.array(list(frequent), np.int64).view(np.uint64))
    rank = np.array([1 + int(frequent[int(c)]).bit_length() for c in known.view(np.int64)], np.uint64)

    def make(texts: list[str | None], _: pa.RecordBatch) -> dict:
        numbers, sizes, bits, leading = [], [], [], []
        for text in texts:
            columns = ngram_row(text, width)
            sizes.append(len(columns))
            numbers.append(row_number(columns))
            bits.append(bit_map(columns))
            order = columns >> np.uint64(8)
            if len(known) and len(columns):
                at = np.minimum(np.searchsorted(known, columns), len(known) - 1)
                order |= np.where(known[at] == columns, rank[at], np.uint64(0)) << np.uint64(56)
                order.sort()
            leading.append(order[:leading_columns(len(columns), percent)].view(np.int64))
        return {"row": pa.array(numbers, pa.int64()), "size": pa.array(sizes, pa.int64()),
                "bits": pa.array(bits, pa.list_(pa.int64())), "leading": pa.array(leading, pa.list_(pa.int64()))}

    return _map_rows(docs.select("doc_id", "text"),
                     "doc_id bigint, row bigint, size bigint, bits array<bigint>, leading array<bigint>", make, ("doc_id",))


def leading_columns(size: int, percent: int) -> int:
    """How many first columns two rows must meet in to be similar enough."""
    return size - (size * percent + 99) // 100 + 1 if size else 0


def _similar_at_most(differing: Column, a_size: Column, b_size: Column, percent: int) -> Column:
    """Whether rows that differ in at least ``differing`` columns can be similar enough."""
    return differing * (100 + percent) <= (a_size + b_size) * (100 - percent)


def _can_meet(x: Column, y: Column, percent: int) -> Column:
    """Whether rows x and y (structs of row, size, place) can be similar enough if this is the first column they share.

    Then the overlap is at most what either row has from here on. Similar rows
    pass in the first column they share, so it doesn't matter where else they fail.
    """
    most = F.least(x["size"] - x["place"], y["size"] - y["place"])
    return _similar_at_most(x["size"] + y["size"] - 2 * most, x["size"], y["size"], percent)


def _can_be_smaller(x: Column, percent: int) -> Column:
    """Whether row x can be similar enough to a row of its size or larger if this is the first column they share."""
    return x["place"] * (100 + percent) <= x["size"] * (100 - percent)


def exact_links(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Of the pairs (a, b) of row numbers, those with enough overlap, computed from the full rows."""
    folder = work_dir(pairs.sparkSession, "ngram-rows")
    needed = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("row"), F.col("a_doc").alias("doc_id")),
                                            F.struct(F.col("b").alias("row"), F.col("b_doc").alias("doc_id"))))
                          .alias("x")).select("x.*").distinct()
    needed.write.parquet(f"{folder}/needed")
    needed = pairs.sparkSession.read.schema("row bigint, doc_id bigint").parquet(f"{folder}/needed")
    if needed.count() <= _SMALL:  # few enough ids to send along, which spares shuffling the texts
        needed = F.broadcast(needed)

    def columns(texts: list[str | None], batch: pa.RecordBatch) -> dict:
        rows = [ngram_row(t, width) for t in texts]
        return {"columns": pa.array([r.tobytes() if row_number(r) == want else None for r, want in
                                     zip(rows, batch.column("row").to_pylist(), strict=True)], pa.binary())}

    texts = docs.withColumnRenamed("doc_id", "_id").join(needed, F.col("_id").eqNullSafe(F.col("doc_id"))) \
        .select("row", "text")
    # Repeated ids may hold other texts; a row's own text is the one with its number.
    _map_rows(texts, "row bigint, columns binary", columns, ("row",)).where("columns is not null") \
        .dropDuplicates(["row"]).write.parquet(f"{folder}/rows")
    rows = pairs.sparkSession.read.schema("row bigint, columns binary").parquet(f"{folder}/rows")
    both = pairs.select("a", "b") \
        .join(rows.select(F.col("row").alias("a"), F.col("columns").alias("a_columns")), "a") \
        .join(rows.select(F.col("row").alias("b"), F.col("columns").alias("b_columns")), "b")

    def product(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("a_columns"), batch.column("b_columns"), strict=True):
                x, y = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                overlap = int((y[at] == x).sum())
                keep.append(overlap * 100 >= (len(x) + len(y) - overlap) * percent)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]) \
                .filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(product, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Groups of documents linked by n-gram sets with a Jaccard similarity of ``percent`` or more.

    Returns a row per document: id, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id that links lead to, its own included.

    Documents without words (null and empty texts) have an empty set and link
    with nothing. Equal texts are linked, so repeated rows share a component.
    A document with a null id counts in its group, which is named by the
    smallest id that isn't null; a null-id document on its own gets null.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    folder = work_dir(spark, "ngram-join")
    build_rows(docs, width, percent, frequent_columns(docs, width)).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    rows.where("size > 0").groupBy("row").agg(
        F.min("doc_id").alias("doc"), *[F.first(c).alias(c) for c in ("size", "bits", "leading")]) \
        .write.parquet(f"{folder}/facts")
    facts = spark.read.parquet(f"{folder}/facts")  # one entry per distinct row
    entries = facts.select(F.posexplode("leading").alias("place", "column"), "row", "size") \
        .select("column", F.struct("row", "size", "place").alias("x"))
    # Most columns have a single row and can't link anything.
    shared = entries.groupBy("column").count().where("count > 1").select("column")
    entries.join(shared, "column").write.parquet(f"{folder}/shared")
    entries = spark.read.schema(entries.schema).parquet(f"{folder}/shared")
    bounds = facts.select("row", "doc", "size", "bits")

    def link(met: DataFrame, name: str) -> DataFrame:
        """The links among rows x and y that meet in a column, each pair compared once."""
        pairs = met.where(_can_meet(F.col("x"), F.col("y"), percent)).select(
            F.least("x.row", "y.row").alias("a"), F.greatest("x.row", "y.row").alias("b")).distinct()
        for side in ("a", "b"):
            pairs = pairs.join(bounds.select(F.col("row").alias(side), *[
                F.col(c).alias(f"{side}_{c}") for c in ("doc", "size", "bits")]), side)
        pairs.where(_similar_at_most(_differing_bits("a_bits", "b_bits"), F.col("a_size"), F.col("b_size"), percent)) \
            .select("a", "b", "a_doc", "b_doc").write.parquet(f"{folder}/pairs-{name}")
        exact_links(spark.read.parquet(f"{folder}/pairs-{name}"), docs, width, percent).write.parquet(f"{folder}/links-{name}")
        return spark.read.schema("a bigint, b bigint").parquet(f"{folder}/links-{name}")

    links, before = spark.createDataFrame([], "a bigint, b bigint"), None
    few_pairs = _PAIRS_A_ROW * facts.count()
    entries = entries.withColumn("component", F.col("x.row"))
    for turn in count():
        hubs = _hubs(entries)
        if turn == 0:
            # Columns with the same rows repeat the same comparisons: the first in the common order stands for all.
            hubs = hubs.groupBy("n", "members").agg(F.min(F.struct("column", "hubs")).alias("first")).select("first.*")
        entries.join(hubs.select("column", "hubs"), "column").write.parquet(f"{folder}/entries-{turn}")
        entries = spark.read.parquet(f"{folder}/entries-{turn}")
        to_hubs = entries.select("x", "component", F.explode("hubs").alias("hub")).select("x", "component", "hub.*") \
            .where("component != other")
        links = links.unionByName(link(to_hubs, str(turn)))
        grown = _components(links)
        # Hubs have met all rows of their column.
        left = entries.where(~F.array_contains(F.transform("hubs", lambda h: h["y"]["row"]), F.col("x.row"))) \
            .select("column", "x", F.col("x.row").alias("row")).join(grown, "row", "left") \
            .select("column", "x", F.coalesce("component", "row").alias("component"))
        left.write.parquet(f"{folder}/left-{turn}")
        left = spark.read.parquet(f"{folder}/left-{turn}")
        apart = left.groupBy("column", "component").agg(
            F.count(F.lit(1)).cast("double").alias("n"), F.count_if(_can_be_smaller(F.col("x"), percent)).alias("smaller")) \
            .groupBy("column").agg((F.sum("n") * F.sum("smaller") - F.sum(F.col("n") * F.col("smaller"))).alias("pairs")) \
            .where("pairs > 0")
        entries = left.join(apart.select("column"), "column")
        pairs = apart.agg(F.coalesce(F.sum("pairs"), F.lit(0.0))).first()[0]
        if pairs <= few_pairs or before is not None and pairs > 0.7 * before:
            break
        before = pairs

    # Similar rows are of similar size: the larger one is in the same class of sizes as the smaller one or in the next.
    size_class = F.floor(F.log(F.col("x.size")) / (-1.01 * math.log(percent / 100))) if percent < 100 else F.col("x.size")
    smaller = entries.where(_can_be_smaller(F.col("x"), percent)).withColumn("class", size_class)
    larger = entries.select("column", F.col("x").alias("y"), F.col("component").alias("other"),
                            F.explode(F.array(size_class, size_class - 1)).alias("class"))
    rest = smaller.join(larger, ["column", "class"]).where(
        (F.struct("x.size", "x.row") < F.struct("y.size", "y.row")) & (F.col("component") != F.col("other")))
    grown = _components(links.unionByName(link(rest, "rest")))

    named = facts.select("row", "doc").join(grown, "row", "left").withColumn("component", F.coalesce("component", "row"))
    smallest = named.groupBy("component").agg(F.min("doc").alias("component_id"))
    named = named.join(smallest, "component").select("row", "component_id")
    return rows.select("doc_id", "size", "row").join(named, "row", "left").select(
        F.col("doc_id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _hubs(entries: DataFrame) -> DataFrame:
    """Per column: its number of rows ``n``, a checksum of its ``members``, and its ``hubs`` with their components.

    The most typical row has the fewest rarer columns before this one: edited
    copies have columns of their own, the text that they were made from has none.
    """
    hub = F.struct(F.col("x").alias("y"), F.col("component").alias("other"))
    first = lambda order: F.min(F.struct(order.alias("order"), F.col("x.row").alias("row"), hub.alias("hub")))["hub"]
    return entries.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("x.row")).alias("members"),
        F.array_distinct(F.array(first(F.col("x.place") / F.col("x.size")), *[
            first(F.col("x.row").bitwiseXOR(F.lit(mask))) for mask in _HUB_MASKS])).alias("hubs"))


def _components(links: DataFrame) -> DataFrame:
    """``row`` and ``component`` of every row that has a link."""
    ends = links.select(F.explode(F.array("a", "b")).alias("node"), F.struct("a", "b").alias("key"))
    return connected_components(ends.select("node"), ends) \
        .select(F.col("node").alias("row"), F.col("label").alias("component"))

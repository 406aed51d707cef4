"""Shards of nearly equal size by k-d tree partitioning.

Documents are points in a space of metadata dimensions, weighted by their bytes.
Starting from one cell, every cell is cut at the weighted median of its widest
dimension until its leaves hold the target bytes. Documents of like size so share
a shard, and shards can be skipped by their value ranges.

All cells of a level are cut together. Medians are found from histograms that
Spark adds up, refined inside the bin that holds the median; the driver sees one
bounded histogram per cell, never the documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log2

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.keys import assign_dense_ids
from tallyhouse.session import checkpoint_root, work_dir

_BINS = 1024
_SPREAD = 1 << 30


@dataclass
class _Cell:
    """A search for the cut of one cell: the range that holds it and the weight below that range."""

    node: int
    dimension: int
    low: int
    high: int
    below: float
    total: float
    spread: int = -1  # how much of the value ``low`` itself belongs to the lower half; -1: the cut is no single value

    @property
    def width(self) -> int:
        return max(1, -(-(self.high - self.low + 1) // _BINS))


def assign_shards(docs: DataFrame, dimensions: list[str], weight: str, depth: int, key: str,
                  tolerance: float = 0.002) -> DataFrame:
    """Add ``shard``, from 0 to 2 ** depth - 1, so that shards have nearly equal sums of ``weight``.

    ``dimensions`` are whole-number columns without nulls. A value that weighs
    more than ``tolerance`` of its cell is divided by a hash of ``key``; rows with
    equal values and keys always stay together. An empty table stays empty.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.withColumn("shard", F.lit(0))
    whole = docs.agg(*[f(d).alias(f"{f.__name__}{i}") for i, d in enumerate(dimensions) for f in (F.min, F.max)]).first()
    scale = [max(1, (whole[f"max{i}"] or 0) - (whole[f"min{i}"] or 0)) for i in range(len(dimensions))]
    for level in range(depth):
        # A hash of its own for every level: copies divided once are evenly spread again.
        spread = F.pmod(F.xxhash64(F.lit(level), key), F.lit(_SPREAD))
        cells = _widest(docs, dimensions, weight, scale)
        _find_cuts(docs, dimensions, weight, cells, tolerance)
        upper = F.lit(False)
        for c in cells:
            value = F.col(dimensions[c.dimension])
            above = value > c.low if c.spread < 0 else (value > c.low) | ((value == c.low) & (spread >= c.spread))
            upper = F.when(F.col("shard") == c.node, above).otherwise(upper)
        # Written down at every level, else each level would repeat the expressions of all before it.
        docs = docs.withColumn("shard", F.col("shard") * 2 + upper.cast("int")).checkpoint()
    return docs


def _widest(docs: DataFrame, dimensions: list[str], weight: str, scale: list[int]) -> list[_Cell]:
    ranges = docs.groupBy("shard").agg(F.sum(weight).alias("total"), *[
        f(d).alias(f"{f.__name__}{i}") for i, d in enumerate(dimensions) for f in (F.min, F.max)]).collect()
    cells = []
    for r in ranges:
        widest = max(range(len(dimensions)), key=lambda i, r=r: (r[f"max{i}"] - r[f"min{i}"]) / scale[i])
        cells.append(_Cell(r["shard"], widest, r[f"min{widest}"], r[f"max{widest}"], 0.0, float(r["total"])))
    return cells


def _find_cuts(docs: DataFrame, dimensions: list[str], weight: str, cells: list[_Cell], tolerance: float) -> None:
    """Narrow the range of every cell until ``low`` is the last value of its lower half."""
    open_cells = [c for c in cells]
    while open_cells:
        place = F.lit(None).cast("bigint")
        for c in open_cells:
            value = F.col(dimensions[c.dimension])
            place = F.when((F.col("shard") == c.node) & value.between(c.low, c.high),
                           F.floor((value - c.low) / c.width)).otherwise(place)
        sums = docs.select("shard", place.alias("bin"), weight).where("bin is not null") \
            .groupBy("shard", "bin").agg(F.sum(weight).alias("weight")).collect()
        still = []
        for c in open_cells:
            bins = np.zeros(_BINS)
            for r in sums:
                if r["shard"] == c.node:
                    bins[r["bin"]] = r["weight"]
            reached = c.below + np.cumsum(bins)
            half = c.total / 2
            at = min(int(np.searchsorted(reached, half)), _BINS - 1)
            before = float(reached[at] - bins[at])
            low, high = c.low + at * c.width, min(c.high, c.low + (at + 1) * c.width - 1)
            if bins[at] <= tolerance * c.total:  # close enough: cut at the nearer end of the bin
                c.low = high if reached[at] - half <= half - before else low - 1
            elif low < high:
                c.low, c.high, c.below = low, high, before
                still.append(c)
            else:
                c.low, c.spread = low, round((half - before) / bins[at] * _SPREAD)
        open_cells = still


def shard_documents(docs: DataFrame, target_bytes: int, id_col: str = "doc_id", text_col: str = "text",
                    heavy: float = 0.1) -> DataFrame:
    """Put every document into shards of nearly equal bytes, none above ``target_bytes`` by much.

    The tree is cut until its leaves reach the target; all leaves lie equally
    deep, as every cut halves the bytes. The dimensions are the text's size and
    its checksum, which both follow from the text alone, so equal texts share a
    shard whatever their other columns say. Only texts whose copies weigh more
    than the share ``heavy`` of a shard are divided, or shards couldn't be equal.
    Returns the id, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and
    ``slot``, the row's number within its shard from 0.

    A null text has the size and checksum of an empty one. Repeated rows each
    get a slot of their own.
    """
    folder = work_dir(docs.sparkSession, "shards")
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
                F.crc32(text.cast("binary")).alias("text_crc32")).write.parquet(folder)
    points = docs.sparkSession.read.parquet(folder)
    total = points.agg(F.sum("size")).first()[0] or 0
    depth = max(0, ceil(log2(total / target_bytes))) if total else 0
    weights = points.groupBy("size", "text_crc32").agg(F.sum("size").alias("weight"))
    # At most 2 ** depth / heavy groups can be that heavy.
    divided = weights.where(F.col("weight") > heavy * total / 2 ** depth).select("size", "text_crc32", F.lit(True).alias("divided"))
    unit = F.when(F.col("divided"), F.xxhash64("doc_id")).otherwise(F.xxhash64("size", "text_crc32"))
    keyed = points.join(F.broadcast(divided), ["size", "text_crc32"], "left").select(*points.columns, unit.alias("unit"))
    placed = assign_shards(keyed, ["size", "text_crc32"], "size", depth, "unit")
    numbered = assign_dense_ids(placed, ["shard", "text_crc32", "size", "doc_id"], "_number")
    first = numbered.groupBy("shard").agg(F.min("_number").alias("_first"))  # one row per shard
    return numbered.join(F.broadcast(first), "shard").select(
        F.col("doc_id").alias(id_col), "size", "text_crc32", "shard", (F.col("_number") - F.col("_first")).alias("slot"))

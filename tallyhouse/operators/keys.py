"""Dense surrogate keys without a single-partition window.

A global ``row_number()`` would pull every row into one task. Instead the rows
are range-partitioned on the ordering columns, each range is numbered
locally, and the ranges are shifted by the sizes of the ranges before them.
The per-range counts are one row per partition, so that lookup stays tiny
and is broadcast. The locally numbered rows are checkpointed (to the shared
checkpoint folder) so that sizes and numbers come from the same ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import checkpoint_root


def assign_dense_ids(
    df: DataFrame,
    order_by: Sequence[str],
    name: str,
    start_after: Column | int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` numbering the rows ``start_after + 1, + 2, ...`` in ``order_by`` order.

    ``order_by`` must identify rows uniquely (ties would be numbered in an
    arbitrary order). ``start_after`` may be a literal or a scalar Column,
    such as the largest key already loaded.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_first() for c in order_by]
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id())
    # Range bounds come from sampling; numbering and sizes must see the same
    # ranges, so the locally numbered rows are checkpointed once and both read it.
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order))).checkpoint()
    sizes = local.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)).alias("_offset"),
    )
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    numbered = local.join(F.broadcast(offsets), "_range").withColumn(
        name, (base + F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("bigint"))
    return numbered.drop("_range", "_local", "_offset")


def assign_dense_ids_by_bucket(
    df: DataFrame,
    bucket: str,
    order_by: Sequence[str],
    name: str,
    start_after: Column | int = 0,
) -> DataFrame:
    """Dense ids when ``bucket`` is the leading ordering column and has few values.

    Rows are numbered inside each bucket and shifted by the sizes of the
    buckets before it. The size table has one row per bucket value, so it must
    be bounded independently of the data volume (a calendar day, a month):
    its running sum runs in one task and the table is broadcast. Everything
    stays one lazy plan, with no sampling and no extra job.
    """
    order = [F.col(c).asc_nulls_first() for c in order_by]
    sizes = df.groupBy(bucket).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        bucket,
        F.sum("_size").over(Window.orderBy(F.col(bucket).asc_nulls_first())
                            .rowsBetween(Window.unboundedPreceding, -1)).alias("_offset"),
    )
    local = df.withColumn("_local", F.row_number().over(Window.partitionBy(bucket).orderBy(*order)))
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    numbered = local.join(F.broadcast(offsets), bucket).withColumn(
        name, (base + F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("bigint"))
    return numbered.drop("_local", "_offset")

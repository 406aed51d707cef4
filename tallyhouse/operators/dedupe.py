"""Deduplication and "one row per key" operators.

All of them keep skewed keys cheap: to find repeated keys only the keys
themselves are shuffled, and top-1-per-key rankings are planned with a partial
group limit on the map side, so a key holding a large share of the rows never
ships all of its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Words of 64 bits in the bitmap of looked-up keys (a power of two); one row each when broadcast.
BITMAP_WORDS = 1 << 20


def _non_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values found on more than one row, with their count ``n``.

    Null keys form one group. Counting is a partial aggregate, so a hot key is
    reduced on the map side before the shuffle.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def split_by_keys(df: DataFrame, found: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` that may hold a key of ``found``, and the rows that surely hold none.

    Every row with a key of ``found`` is in the first part, along with a few
    others that an exact step has to tell apart; rows with a null key are in the
    second. The keys are broadcast as a bitmap of their hashes, whose size has a
    bound whatever their number, so neither part is shuffled. With very many
    keys more rows land in the first part.
    """
    hashed = F.xxhash64(*keys)
    word = F.shiftrightunsigned(hashed, 6).bitwiseAND(F.lit(BITMAP_WORDS - 1)).alias("_word")
    bit = hashed.bitwiseAND(F.lit(63)).cast("int")
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_bits")
    words = found.where(_non_null(keys)).groupBy(word).agg(bits)
    marked = df.select("*", word).join(F.broadcast(words), "_word", "left").select(
        *df.columns, (_non_null(keys) & (F.coalesce(F.getbit("_bits", bit), F.lit(0)) == 1)).alias("_may"))
    return marked.where(F.col("_may")).drop("_may"), marked.where(~F.col("_may")).drop("_may")


def _split_repeated_keys(df: DataFrame, keys: Sequence[str], source: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Rows whose key may be on several rows, and rows whose key surely isn't.

    Nearly all keys are single, so counting them before the shuffle would only
    hold each of them in memory once more. Adaptive execution joins partitions
    by their compressed size, which is tiny for keys; with a given number of
    partitions it leaves them apart, so that no task counts too many keys.
    """
    found = (df if source is None else source).where(_non_null(keys)).select(*keys)
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return split_by_keys(df, repeated_keys(found.repartition(partitions, *keys), keys).select(*keys), keys)


def drop_repeated_keys(df: DataFrame, keys: Sequence[str], source: DataFrame | None = None) -> DataFrame:
    """Remove every row whose (non-null) key occurs on more than one row.

    ``source`` may name the rows that ``df`` was made from by leaving some out
    and changing no key. Its keys are counted instead, which spares computing
    ``df`` once more; rows are still only removed for copies in ``df``.

    All copies go, identical ones too. Rows with a null key component are kept.
    Only the keys are counted over all rows. Rows whose key can't be repeated
    pass through without a shuffle; the others are counted with their values,
    where a hot key is reduced to one partial row per task on the map side.
    Only groups of one row survive, so the per-column values always come from
    that row; keeping columns apart (not as one row struct) lets Spark prune the
    ones a consumer never reads.
    """
    suspects, single = _split_repeated_keys(df, keys, source)
    values = [F.any_value(c).alias(c) for c in df.columns if c not in keys]
    counted = suspects.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *values)
    return single.unionByName(counted.where(F.col("_n") == 1).select(*df.columns))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], source: DataFrame | None = None) -> DataFrame:
    """Keep the first row of each key under ``order``; rows with a null key all stay.

    For ``source`` see ``drop_repeated_keys``.

    ``order`` must be a total order over the columns for a repeatable result.
    Only rows whose key may be repeated are shuffled and ranked, planned as
    ``row_number() == 1``, which Spark turns into a partial group limit before
    the shuffle.
    """
    suspects, single = _split_repeated_keys(df, keys, source)
    return single.unionByName(latest_per_key(suspects, keys, order))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per non-null key: the first under ``order`` (newest first)."""
    keyed = df.where(_non_null(keys))
    w = Window.partitionBy(*keys).orderBy(*order)
    return keyed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def on_newest_dates(df: DataFrame, keys: Sequence[str], date: str, when: Sequence[Column] = ()) -> DataFrame:
    """The rows with the newest ``date`` of their key, along with a few others that an exact step has to tell apart.

    For each condition in ``when``, also the rows with the newest date among
    those of the key that meet it. Rows with a null key are left out; a null date
    is the oldest. Dates are found by an aggregate that sorts nothing, so the rows
    left for ranking are few, and only those have to be sorted by all their columns.
    """
    dated = df.withColumn("_date", F.coalesce(F.unix_date(date), F.lit(-(1 << 31))))
    newest = [F.max("_date"), *[F.max(F.when(condition, F.col("_date"))) for condition in when]]
    found = dated.where(_non_null(keys)).groupBy(*keys).agg(*[n.alias(f"_newest{i}") for i, n in enumerate(newest)])
    found = found.select(*keys, F.explode(F.array(*[f"_newest{i}" for i in range(len(newest))])).alias("_date"))
    return split_by_keys(dated, found, [*keys, "_date"])[0].drop("_date")


def split_repeated(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> tuple[DataFrame, DataFrame]:
    """The rows to keep, one per non-null key, and the rows left over; a row with a null key is left over.

    Where a key repeats, its first row under ``order`` stays. Only the keys are
    counted and shuffled; the few rows whose key repeats are then ranked, and
    all others pass through.
    """
    keyed = df.where(_non_null(keys))
    repeated = repeated_keys(keyed.select(*keys), keys).select(*keys)
    ranked = keyed.join(repeated, list(keys), "left_semi").select(
        *df.columns, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).alias("_rn"))
    kept = keyed.join(repeated, list(keys), "left_anti").select(*df.columns).unionByName(
        ranked.where(F.col("_rn") == 1).drop("_rn"))
    return kept, df.where(~_non_null(keys)).unionByName(ranked.where(F.col("_rn") > 1).drop("_rn"))

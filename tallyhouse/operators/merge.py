"""Merging new rows into an existing table without a table format.

Each merge returns the whole new table as a DataFrame; publishing it is the
caller's job (see ``sources.warehouse``). All merges are idempotent: running
one again on its own result adds nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every target row unchanged, plus source rows whose key equals no target key.

    Comparison is exact; a null key in the target matches nothing, so a null
    source key is always new.
    """
    target_keys = target.select(*keys).where(_all_non_null(keys))
    new = source.join(target_keys, list(keys), "left_anti")
    return target.unionByName(new.select(*target.columns))


def _all_non_null(keys: Sequence[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def update_from(
    target: DataFrame,
    source: DataFrame,
    key: str,
    columns: Sequence[str],
    skip_nulls: bool = True,
) -> DataFrame:
    """Overwrite ``columns`` of target rows from the source row with the same key.

    The source must be unique on ``key``. With ``skip_nulls`` a null source
    value never overwrites; otherwise a matched row takes the source value even
    when it is null. Unmatched target rows are unchanged.
    """
    src = source.select(
        F.col(key).alias("_k"), F.lit(True).alias("_matched"), *[F.col(c).alias(f"_new_{c}") for c in columns]
    )
    joined = target.join(src, target[key] == src["_k"], "left")
    out = []
    for c in target.columns:
        if c in columns:
            if skip_nulls:
                out.append(F.coalesce(F.col(f"_new_{c}"), F.col(c)).cast(target.schema[c].dataType).alias(c))
            else:
                out.append(
                    F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c))
                    .cast(target.schema[c].dataType).alias(c)
                )
        else:
            out.append(F.col(c))
    return joined.select(*out)

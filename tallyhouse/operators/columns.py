"""Table shape: conforming to a declared schema, retyping, adding and dropping columns.

Parquet has no ALTER TABLE; each of these returns a new DataFrame with the
new shape, and writing it is the caller's choice.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project and cast ``df`` to ``schema``: its columns, its order, its types.

    Columns the schema lacks are dropped; columns ``df`` lacks are added as null.
    Casts are strict (ANSI): a value that does not fit fails the job.
    """
    present = {c.lower(): c for c in df.columns}
    out = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        value = F.col(src) if src is not None else F.lit(None)
        out.append(value.cast(f.dataType).alias(f.name))
    return df.select(*out)


class NullInRequiredColumn(ValueError):
    """A required column holds a null."""


def retype_columns(df: DataFrame, types: Mapping[str, str | T.DataType], not_null: Iterable[str] = ()) -> DataFrame:
    """Change column types, and make the job fail on a null in any ``not_null`` column.

    A value that cannot be cast fails the job (ANSI casts), as does a null in
    a required column; the check runs inside the same scan.
    """
    changed = {c: F.col(c).cast(t) for c, t in types.items()}
    for c in not_null:
        col = changed.get(c, F.col(c))
        changed[c] = F.when(col.isNull(), F.raise_error(F.lit(f"null in required column {c}"))).otherwise(col)
    return df.withColumns(changed)


def add_columns(df: DataFrame, types: Mapping[str, str | T.DataType]) -> DataFrame:
    """Add typed columns holding null."""
    return df.withColumns({c: F.lit(None).cast(t) for c, t in types.items()})


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.drop(*columns)


def append_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """``target`` plus ``rows`` matched by column name; columns ``rows`` lacks are null."""
    return target.unionByName(rows, allowMissingColumns=True).select(*target.columns)

"""Reading tables with declared schemas.

A table named ``name`` lives at ``<data_dir>/<name>.parquet`` (a file or a
folder of part files). Reads are lazy; the schema check only reads Parquet
footers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyhouse.sources.schemas import TABLES


class SchemaMismatch(ValueError):
    """The stored schema differs from the declared one."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless names (case-insensitive), order and types agree."""
    got, want = _shape(actual), _shape(declared)
    if got != want:
        missing = [c for c in want if c not in got]
        extra = [c for c in got if c not in want]
        raise SchemaMismatch(
            f"{name}: stored schema does not match the declared one; "
            f"missing or changed {missing}, unexpected {extra}"
        )


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    name: str = "table",
    fmt: str = "parquet",
    verify: bool = True,
) -> DataFrame:
    """Read ``path`` with a declared schema; fail fast when the files disagree.

    Parquet and ORC carry their own schema, which is compared with the declared
    one before the read. CSV and JSON are read with the declared schema only.
    """
    if verify and fmt in ("parquet", "orc"):
        check_schema(spark.read.format(fmt).load(path).schema, schema, name)
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``data_dir`` with its declared schema."""
    return read_table(spark, table_path(data_dir, name), TABLES[name], name)

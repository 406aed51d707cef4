"""Taking in deliveries of many Parquet files whose columns may have drifted.

The columns of every file are read from its footer inside Spark tasks, so a
delivery of many thousand files is checked side by side and no row is read
before it is known which files fit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.sources.warehouse import write_table

FILE_NAME = r"([^/]+?)(?:\.parquet)?$"


def problem_column(found: pa.Schema, expected: T.StructType) -> str | None:
    """The first expected column that ``found`` lacks, has twice or has in another type.

    The case of names, the order of columns and further columns don't matter.
    """
    types: dict[str, list[pa.DataType]] = {}
    for column in found:
        types.setdefault(column.name.lower(), []).append(column.type)
    for column in expected:
        same = types.get(column.name.lower(), [])
        try:
            if [from_arrow_type(t) for t in same] != [column.dataType]:
                return column.name
        except TypeError:  # a type that no Spark column has
            return column.name
    return None


def _open(path: str) -> pa.NativeFile:
    if path.startswith("file:"):
        return fs.LocalFileSystem().open_input_file(path[len("file:"):])
    system, name = fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    return system.open_input_file(name)


def check_files(files: DataFrame, expected: T.StructType) -> DataFrame:
    """``path``, ``row_count`` and ``problem_column`` (null: the file fits) of every file.

    A file that isn't Parquet has no columns and no rows.
    """
    def footers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, problems = [], []
            for path in batch.column("path").to_pylist():
                with _open(path) as source:
                    try:
                        footer = pq.ParquetFile(source)
                        rows.append(footer.metadata.num_rows)
                        problems.append(problem_column(footer.schema_arrow, expected))
                    except pa.ArrowInvalid:
                        rows.append(0)
                        problems.append(expected[0].name)
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), pa.array(rows, pa.int64()), pa.array(problems, pa.string())],
                names=["path", "row_count", "problem_column"])

    return files.select("path").mapInArrow(footers, "path string, row_count bigint, problem_column string")


def ingest_files(files: DataFrame, target: str, expected: T.StructType, name: str = FILE_NAME) -> DataFrame:
    """Write the rows of all files that fit to ``target`` as one table; returns a row per file.

    ``files`` has the ``path`` of every file, ``expected`` the table's columns.
    The first group of the pattern ``name`` is a file's name within its path.
    A large file may be delivered in parts that share a name: it is refused
    whole if any part doesn't fit. ``target`` must not exist yet. It is written
    even if no file fits, as an empty table.

    Returns ``file``, ``row_count``, ``accepted`` and ``problem_column``, the first
    column in table order that is missing or of another type.
    """
    spark = files.sparkSession
    order = {column.name: k for k, column in enumerate(expected)}
    place = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    checked = check_files(files, expected).select(
        F.regexp_extract("path", name, 1).alias("file"), "path", "row_count", place[F.col("problem_column")].alias("place"))
    report = checked.groupBy("file").agg(
        F.sum("row_count").alias("row_count"), F.min("place").alias("place"), F.collect_list("path").alias("paths")).collect()
    # Spark plans a read from the list of its files, so that list is held here anyway.
    fitting = [path for r in report if r["place"] is None for path in r["paths"]]
    rows = spark.read.schema(expected).parquet(*fitting) if fitting else spark.createDataFrame([], expected)
    write_table(rows, target, mode="errorifexists")
    names = list(order)
    return spark.createDataFrame(
        [(r["file"], r["row_count"], r["place"] is None, None if r["place"] is None else names[r["place"]]) for r in report],
        "file string, row_count bigint, accepted boolean, problem_column string")


def files_under(spark, folder: str) -> DataFrame:
    """``path`` of every Parquet file under ``folder``, at any depth; contents are not read."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet") \
        .load(folder).select("path")

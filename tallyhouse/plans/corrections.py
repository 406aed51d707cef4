"""Carrying returns and corrections of a new delivery into sale lines loaded before.

The nightly merge adds lines it doesn't know and skips the others. Here the
others are updated. A value that the delivery names replaces the loaded one; a
default that the cleaning filled in only fills a gap. Only files that hold a
line that really changes are written anew, all others stay part of the table.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.dedupe import drop_repeated_keys
from tallyhouse.plans import cleaning
from tallyhouse.session import work_dir
from tallyhouse.sources import schemas
from tallyhouse.sources.tables import load
from tallyhouse.sources.warehouse import Warehouse, bootstrap, write_table

LINE_KEY = ["order_id", "product_id"]
CORRECTED = ["customer_id", "salesperson_id", "order_quantity", "total_price", "discount", "return_status"]


def delivered_corrections(raw: DataFrame) -> DataFrame:
    """The cleaned values of each delivered line, as structs ``_<column>`` of the value and whether it was delivered.

    A line is a cleaned row with an order and a product id; there is one per
    order, since the cleaning removes repeated orders.
    """
    marked = raw.withColumns({f"_given_{c}": F.col(c).isNotNull() for c in CORRECTED})
    clean = drop_repeated_keys(cleaning.repaired_rows(marked, [f"_given_{c}" for c in CORRECTED]), ["order_id"])
    return clean.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select(
        *LINE_KEY, *[F.struct(F.col(c).alias("value"), F.col(f"_given_{c}").alias("given")).alias(f"_{c}") for c in CORRECTED])


def _corrected(column: str) -> Column:
    """A delivered value replaces the loaded one; a default fills a null; without a match all is null and nothing changes."""
    new = F.col(f"_{column}")
    return F.when(new["given"], new["value"]).otherwise(F.coalesce(F.col(column), new["value"]))


def corrected_lines(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """``lines`` with the corrections applied; no line is added, removed or multiplied."""
    return lines.join(corrections, LINE_KEY, "left").select(
        *[_corrected(c).cast(lines.schema[c].dataType).alias(c) if c in CORRECTED else F.col(c) for c in lines.columns])


def _plain(path: str) -> str:
    """One spelling for a file's path, as readers name it in different ways."""
    return re.sub(r"^file:/+", "/", unquote(path))


def update_loaded_sales(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Apply the delivery's corrections to the table ``wh_fact_sales`` and publish it; returns the table.

    The corrections that change anything are found and written first. They are
    few next to the loaded lines, so only line keys and the corrected columns of
    the fact meet them in a join. Then the files with changed lines are
    rewritten. Without changes nothing is published, so a second run does nothing.
    """
    spark, start, run = wh.spark, wh.current_version(), uuid.uuid4().hex
    fact = wh.table("wh_fact_sales", start)
    changes = reduce(lambda a, b: a | b, [~_corrected(c).eqNullSafe(F.col(c)) for c in CORRECTED])
    found = fact.select(*LINE_KEY, *CORRECTED, F.col("_metadata.file_path").alias("_file")).join(
        delivered_corrections(raw), LINE_KEY).where(changes)
    folder = wh.data_folder("sales_corrections", run)
    write_table(found.select("_file", *LINE_KEY, *[f"_{c}" for c in CORRECTED]), folder, mode="errorifexists")
    corrections = spark.read.parquet(folder)
    # One name per file: as many as the table's own listing holds.
    touched = {_plain(r["_file"]) for r in corrections.select("_file").distinct().collect()}
    if not touched:
        return fact
    files = fact.inputFiles()
    rewritten = spark.read.schema(fact.schema).parquet(*[f for f in files if _plain(f) in touched])
    new = wh.data_folder("wh_fact_sales", run)
    # Repeated lines share a correction.
    write_table(corrected_lines(rewritten, corrections.drop("_file").dropDuplicates(LINE_KEY)), new, mode="errorifexists")
    wh.publish({"wh_fact_sales": [*[f for f in files if _plain(f) not in touched], new]}, expected_version=start)
    return wh.table("wh_fact_sales")


def run_update_loaded_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct a warehouse that starts as the tables in ``data_dir``; returns the whole fact."""
    wh = bootstrap(spark, work_dir(spark, "corrections"), data_dir, list(schemas.WAREHOUSE))
    return update_loaded_sales(wh, load(spark, data_dir, "raw_ecommerce_data"))


def _updated_sql(column: str, kind: str) -> str:
    return (f"CASE WHEN s.order_id IS NULL THEN f.{column} WHEN r.{column} IS NOT NULL THEN s.{column} "
            f"ELSE coalesce(f.{column}, s.{column}) END::{kind} AS {column}")


UPDATE_LOADED_SALES_SQL = cleaning.STAGING_CTE_SQL + f"""
, given AS (
  SELECT * FROM parsed WHERE od IS NOT NULL AND dd IS NOT NULL AND order_id IN (SELECT order_id FROM unique_ids)
)
SELECT f.order_id, {_updated_sql("customer_id", "VARCHAR")}, f.product_id, {_updated_sql("salesperson_id", "VARCHAR")}, f.date_id,
       {_updated_sql("order_quantity", "INTEGER")}, {_updated_sql("total_price", "DECIMAL(12,2)")},
       {_updated_sql("discount", "DECIMAL(5,2)")}, {_updated_sql("return_status", "VARCHAR")}
FROM wh_fact_sales f LEFT JOIN staging s ON s.order_id = f.order_id AND s.product_id = f.product_id
LEFT JOIN given r ON r.order_id = s.order_id
"""

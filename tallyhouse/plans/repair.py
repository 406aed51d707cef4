"""Repairing a loaded warehouse so that it keeps its own rules.

Rows are removed first (null keys, then repeated keys), and only then do missing
dimension members get placeholder rows, so that no removal can leave a line
without its member. Tables are checked as written and published together; a
warehouse that still breaks a rule is never published.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.ordering import newest_first
from tallyhouse.operators.columns import conform
from tallyhouse.operators.dedupe import split_repeated
from tallyhouse.plans import audits, cleaning, incremental, star
from tallyhouse.session import work_dir
from tallyhouse.sources import schemas
from tallyhouse.sources.tables import load
from tallyhouse.sources.warehouse import Warehouse, bootstrap, publish_tables, write_table

# The keys of each table that must be filled and unique.
KEYS = {
    "wh_customers": [["customer_id"]],
    "wh_products": [["product_id"]],
    "wh_salespersons": [["salesperson_id"]],
    "wh_dates": [["date_id"]],
    "wh_locations": [["location_id"], ["customer_id"]],
    "wh_fact_sales": [["order_id", "product_id"]],
}
REMOVED_SALES = "removed_sales"


def keep_one_per_key(df: DataFrame, keys: list[list[str]]) -> tuple[DataFrame, DataFrame]:
    """One row for each value of every key in ``keys``, and the rows that had to go."""
    removed = []
    for key in keys:
        df, gone = split_repeated(df, key, newest_first(key, df.columns))
        removed.append(gone)
    return df, reduce(DataFrame.unionByName, removed)


def placeholders(name: str, dimension: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """A row for every id that ``tables`` refer to and ``dimension`` lacks; ids compare exactly."""
    key = KEYS[name][0][0]
    referring = [tables[t].select(F.col(column).alias(key)).where(F.col(column).isNotNull()).distinct()
                 for t, column, parent, _ in audits.REFERENCE_RULES if parent == name]
    missing = reduce(DataFrame.union, referring).distinct().join(dimension.select(key), key, "left_anti")
    text = {"wh_customers": dict(zip(["customer_name"], star.UNKNOWN_MEMBER[1:])),
            "wh_products": dict(zip(["product_name", "category", "sub_category"], star.PLACEHOLDER_PRODUCT))}.get(name, {})
    return conform(missing.withColumns({c: F.lit(value) for c, value in text.items()}), schemas.WAREHOUSE[name])


def repair_warehouse(wh: Warehouse) -> DataFrame:
    """Repair and publish all warehouse tables; returns rows before, removed, added and after by table.

    Removed sale lines are added to the table ``removed_sales``. What breaks only
    a length rule stays as it is. A second repair finds nothing to do.
    """
    spark, start, run = wh.spark, wh.current_version(), uuid.uuid4().hex
    base = wh.manifest(start)
    before = {name: wh.table(name, start) for name in KEYS}
    published: dict[str, list[str]] = {}
    counts = []
    for name, keys in KEYS.items():
        kept, removed = keep_one_per_key(before[name], keys)
        parts = {"kept": kept}
        if name in {parent for _, _, parent, _ in audits.REFERENCE_RULES}:
            # Every key of the dimension keeps one row, so the input tells which members are missing.
            parts["added"] = placeholders(name, before[name], before)
        if name == "wh_fact_sales":
            folder = wh.data_folder(REMOVED_SALES, run)
            write_table(removed, folder, mode="errorifexists")
            published[REMOVED_SALES] = [*base.get(REMOVED_SALES, []), folder]
        published[name] = [wh.data_folder(name, run, part) for part in parts]
        for part, df in parts.items():
            write_table(df, wh.data_folder(name, run, part), mode="errorifexists")
        n = {part: spark.read.parquet(wh.data_folder(name, run, part)).count() for part in parts}
        rows, added = before[name].count(), n.get("added", 0)
        counts.append((name, rows, rows - n["kept"], added, n["kept"] + added))
    audits.require_constraints(audits.constraint_violations(
        {name: spark.read.parquet(*published[name]) for name in KEYS}))
    wh.publish(published, expected_version=start)
    return spark.createDataFrame(
        counts, "table_name string, rows_before bigint, rows_removed bigint, rows_added bigint, rows_after bigint")


# ---------------------------------------------------------------- locations


def _known(column: str):
    """The column where it says something: not null and not 'unknown' in any case."""
    return F.when(F.lower(column) != "unknown", F.col(column))


def complete_locations(locations: DataFrame, customers: DataFrame) -> DataFrame:
    """Fill missing places in two steps; what no source knows becomes 'Unknown'.

    A missing city, state or region takes the smallest known value among the
    customer's rows in ``customers``. Then a missing country takes the most
    frequent country of the rows with the same state, the smallest of equally
    frequent ones. Values that are there stay, as do all ids and rows.
    """
    places = ["city", "state", "region"]
    known = customers.groupBy("customer_id").agg(*[F.min(_known(c)).alias(f"_{c}") for c in places])
    filled = locations.join(known, "customer_id", "left").select(
        "location_id", "customer_id", *[F.coalesce(_known(c), f"_{c}").alias(c) for c in places],
        _known("country").alias("country"))
    counted = filled.where("state is not null and country is not null").groupBy("state", "country").count()
    # The largest count comes first, then the smallest name: one row per state.
    usual = counted.groupBy("state").agg(F.min(F.struct(-F.col("count"), "country")).alias("_usual"))
    unknown = F.lit(star.UNKNOWN_PLACE)
    return filled.join(usual, "state", "left").select(
        "location_id", "customer_id", F.coalesce("city", unknown).alias("city"), F.coalesce("state", unknown).alias("state"),
        F.coalesce("country", "_usual.country", unknown).alias("country"), F.coalesce("region", unknown).alias("region"))


# ---------------------------------------------------------------- queries over a data folder


def run_repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a warehouse that starts as the tables in ``data_dir``."""
    return repair_warehouse(bootstrap(spark, work_dir(spark, "repair"), data_dir, list(schemas.WAREHOUSE)))


def run_complete_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the completed location table and return it as written."""
    customers = incremental.merge_customers(load(spark, data_dir, "wh_customers"), cleaning.staging(spark, data_dir))
    completed = complete_locations(load(spark, data_dir, "wh_locations"), customers)
    wh = Warehouse(spark, work_dir(spark, "complete-locations"))
    return publish_tables(wh, {"wh_locations": completed})["wh_locations"]


# ---------------------------------------------------------------- reference SQL (DuckDB)

REPAIR_WAREHOUSE_SQL = """
WITH c AS (
  SELECT 'wh_customers' AS table_name, (SELECT count(*) FROM wh_customers) AS n,
         (SELECT count(DISTINCT customer_id) FROM wh_customers) AS kept,
         (SELECT count(DISTINCT id) FROM (SELECT customer_id AS id FROM wh_fact_sales UNION ALL SELECT customer_id FROM wh_locations)
          WHERE id NOT IN (SELECT customer_id FROM wh_customers WHERE customer_id IS NOT NULL)) AS added
  UNION ALL SELECT 'wh_products', (SELECT count(*) FROM wh_products), (SELECT count(DISTINCT product_id) FROM wh_products),
         (SELECT count(DISTINCT product_id) FROM wh_fact_sales
          WHERE product_id NOT IN (SELECT product_id FROM wh_products WHERE product_id IS NOT NULL))
  UNION ALL SELECT 'wh_salespersons', (SELECT count(*) FROM wh_salespersons),
         (SELECT count(DISTINCT salesperson_id) FROM wh_salespersons),
         (SELECT count(DISTINCT salesperson_id) FROM wh_fact_sales
          WHERE salesperson_id NOT IN (SELECT salesperson_id FROM wh_salespersons WHERE salesperson_id IS NOT NULL))
  UNION ALL SELECT 'wh_dates', (SELECT count(*) FROM wh_dates), (SELECT count(DISTINCT date_id) FROM wh_dates),
         (SELECT count(DISTINCT date_id) FROM wh_fact_sales
          WHERE date_id NOT IN (SELECT date_id FROM wh_dates WHERE date_id IS NOT NULL))
  UNION ALL SELECT 'wh_locations', (SELECT count(*) FROM wh_locations), (SELECT count(DISTINCT customer_id) FROM wh_locations), 0
  UNION ALL SELECT 'wh_fact_sales', (SELECT count(*) FROM wh_fact_sales),
         (SELECT count(*) FROM (SELECT DISTINCT order_id, product_id FROM wh_fact_sales
          WHERE order_id IS NOT NULL AND product_id IS NOT NULL)), 0
)
SELECT table_name, n::BIGINT AS rows_before, (n - kept)::BIGINT AS rows_removed, added::BIGINT AS rows_added,
       (kept + added)::BIGINT AS rows_after FROM c
"""

COMPLETE_LOCATIONS_SQL = incremental._MERGE_CTE_SQL + """
, mc AS (
  SELECT * FROM wh_customers
  UNION ALL SELECT * FROM k WHERE NOT EXISTS (SELECT 1 FROM wh_customers w WHERE w.customer_id = k.customer_id)
),
known AS (
  SELECT customer_id, min(city) FILTER (lower(city) <> 'unknown') AS city, min(state) FILTER (lower(state) <> 'unknown') AS state,
         min(region) FILTER (lower(region) <> 'unknown') AS region FROM mc GROUP BY 1
),
filled AS (
  SELECT l.location_id, l.customer_id, CASE WHEN lower(l.city) <> 'unknown' THEN l.city ELSE g.city END AS city,
         CASE WHEN lower(l.state) <> 'unknown' THEN l.state ELSE g.state END AS state,
         CASE WHEN lower(l.country) <> 'unknown' THEN l.country END AS country,
         CASE WHEN lower(l.region) <> 'unknown' THEN l.region ELSE g.region END AS region
  FROM wh_locations l LEFT JOIN known g USING (customer_id)
),
usual AS (
  SELECT state, country FROM (
    SELECT state, country, row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, country) AS rn
    FROM filled WHERE state IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2) WHERE rn = 1
)
SELECT location_id, customer_id, coalesce(city, 'Unknown') AS city, coalesce(f.state, 'Unknown') AS state,
       coalesce(f.country, u.country, 'Unknown') AS country, coalesce(region, 'Unknown') AS region
FROM filled f LEFT JOIN usual u ON u.state = f.state
"""

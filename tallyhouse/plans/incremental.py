"""Merging a new delivery into an existing warehouse.

Dimensions only gain rows they do not have yet (loaded rows are never
touched), except product prices, which take the latest known price. New
surrogate keys continue above the largest existing key. Every merge is
idempotent: running it on its own result adds nothing.

``load_delivery`` runs the whole nightly load: it cleans the delivery once,
writes each merged table, and publishes all of them with one manifest, so
readers see the old warehouse or the new one, never a mix. Insert-only tables
are published as the old files plus a folder of new rows; nothing loaded
before is copied. Every folder is written at most once per run id, so a job
restarted with the same run id resumes where it stopped.
"""

from __future__ import annotations

import logging
import zlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.columns import conform
from tallyhouse.operators.keys import assign_dense_ids, assign_dense_ids_by_bucket
from tallyhouse.operators.merge import insert_missing, update_from
from tallyhouse.plans import cleaning, star
from tallyhouse.session import work_dir
from tallyhouse.sources import schemas
from tallyhouse.sources.tables import load, read_table
from tallyhouse.sources.warehouse import Warehouse, append_rows_to, bootstrap, publish_tables, write_once

log = logging.getLogger("tallyhouse")

WAREHOUSE_TABLES = ["wh_customers", "wh_products", "wh_salespersons", "wh_dates", "wh_locations", "wh_fact_sales"]


def _largest(df: DataFrame, col: str):
    """The largest existing key as a scalar Column (0 for an empty table)."""
    return df.select(F.coalesce(F.max(col), F.lit(0)).cast("bigint")).scalar()


def new_customers(wh: DataFrame, staging: DataFrame) -> DataFrame:
    return star.dim_customers(staging).join(_keys(wh, "customer_id"), "customer_id", "left_anti")


def new_salespersons(wh: DataFrame, staging: DataFrame) -> DataFrame:
    return star.dim_salesperson(staging).join(_keys(wh, "salesperson_id"), "salesperson_id", "left_anti")


def _keys(df: DataFrame, *cols: str) -> DataFrame:
    """The filled keys of a table, to look up in anti joins; repeats do no harm there."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.select(*cols).where(cond)


def merge_customers(wh: DataFrame, staging: DataFrame) -> DataFrame:
    """Loaded customers unchanged plus customers first seen in the delivery."""
    return insert_missing(wh, star.dim_customers(staging), ["customer_id"])


def merge_salespersons(wh: DataFrame, staging: DataFrame) -> DataFrame:
    return insert_missing(wh, star.dim_salesperson(staging), ["salesperson_id"])


def merge_products(wh: DataFrame, staging: DataFrame) -> DataFrame:
    """Add unseen products, then give every row the latest known price (a null never overwrites)."""
    delivered = star.dim_products(staging)
    added = insert_missing(wh, delivered, ["product_id"])
    prices = delivered.where(F.col("unit_price").isNotNull()).select("product_id", "unit_price")
    return update_from(added, prices, "product_id", ["unit_price"], skip_nulls=True)


def new_date_pairs(wh: DataFrame, staging: DataFrame) -> DataFrame:
    """Delivery date pairs the dimension lacks, numbered above its largest key."""
    pairs = staging.select("order_date", "delivery_date").distinct()
    unseen = pairs.join(_keys(wh, "order_date", "delivery_date"), ["order_date", "delivery_date"], "left_anti")
    numbered = assign_dense_ids_by_bucket(unseen, "order_date", ["order_date", "delivery_date"], "date_id",
                                          start_after=_largest(wh, "date_id"))
    return star.with_calendar(numbered)


def merge_dates(wh: DataFrame, staging: DataFrame) -> DataFrame:
    return wh.unionByName(new_date_pairs(wh, staging))


def new_fact_lines(wh: DataFrame, staging: DataFrame, merged_dates: DataFrame, batch: int | None = None,
                   batches: int = 1) -> DataFrame:
    """Delivery lines not loaded yet, keyed on the smallest merged date key of their order date.

    With ``batch``, only lines whose (order_id, product_id) hash falls in that
    batch, from staging that has been written. The loaded keys are then first
    reduced to delivered ones: a small delivery is sent to the loaded fact, which
    so needs no shuffle, however large it has grown.
    """
    lines = star.fact_sales(staging, merged_dates)
    loaded = _keys(wh, "order_id", "product_id")
    if batch is not None:
        lines = lines.where(_batch_of(batches) == batch)
        delivered = _keys(staging, "order_id", "product_id").where(_batch_of(batches) == batch)
        loaded = loaded.join(delivered, ["order_id", "product_id"], "left_semi")
    return lines.join(loaded, ["order_id", "product_id"], "left_anti")


def _batch_of(batches: int = 1):
    return F.pmod(F.xxhash64("order_id", "product_id"), F.lit(batches))


def merge_fact(wh: DataFrame, staging: DataFrame, merged_dates: DataFrame) -> DataFrame:
    return wh.unionByName(new_fact_lines(wh, staging, merged_dates))


def merged_customers(fact: DataFrame, staging: DataFrame) -> DataFrame:
    """Customers with lines in the merged fact, without merging it.

    Every delivered line with an order and a product id finds a date, so it is
    either loaded already or will be. A line that was loaded before under another
    customer adds none, so those are left out.
    """
    delivered = staging.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    new = delivered.join(_keys(fact, "order_id", "product_id"), ["order_id", "product_id"], "left_anti")
    return fact.select("customer_id").distinct().unionByName(new.select("customer_id").distinct())


def new_locations(wh: DataFrame, merged_fact: DataFrame, staging: DataFrame) -> DataFrame:
    """A placeholder-filled location for each customer of ``merged_fact`` that the table lacks."""
    buyers = merged_fact.select("customer_id").distinct().join(_keys(wh, "customer_id"), "customer_id", "left_anti")
    geo = star.dim_customers(staging).select("customer_id", "city", "state", "region")
    placed = buyers.join(geo, "customer_id", "left").select(
        "customer_id",
        *[F.coalesce(F.col(c), F.lit(star.UNKNOWN_PLACE)).alias(c) for c in ("city", "state")],
        F.lit(star.UNKNOWN_PLACE).alias("country"),
        F.coalesce(F.col("region"), F.lit(star.UNKNOWN_PLACE)).alias("region"),
    )
    numbered = assign_dense_ids(placed, ["customer_id"], "location_id", start_after=_largest(wh, "location_id"))
    return numbered.select(*schemas.columns(schemas.DIM_LOCATIONS))


def merge_locations(wh: DataFrame, merged_fact: DataFrame, staging: DataFrame) -> DataFrame:
    return wh.unionByName(new_locations(wh, merged_fact, staging))


# ---------------------------------------------------------------- the nightly load


@dataclass
class LoadResult:
    counts: DataFrame
    version: int | None


class Stopped(RuntimeError):
    """Raised on purpose after a given number of written folders (to test restarts)."""


def unfinished_run(run_id: str, start: int | None, batches: int, raw: DataFrame) -> str:
    """Name for the folders of an unfinished run.

    Folders are only taken up again by a run that starts from the same
    warehouse version, cuts the fact into as many batches and reads the same
    files; any other run computes its own.
    """
    files = zlib.crc32("\n".join(sorted(raw.inputFiles())).encode())
    return f"{run_id}.v{start}.b{batches}.{files:08x}"


def load_delivery(
    spark: SparkSession,
    raw_path: str,
    wh: Warehouse,
    run_id: str,
    fact_batches: int = 4,
    stop_after: int | None = None,
) -> LoadResult:
    """Clean a delivery and merge it into every warehouse table; publish all together.

    Order: staging (and its quarantine), then customers, products,
    salespeople and dates, then the fact (keyed against the merged dates),
    then locations (from the merged fact). New fact lines are written in
    ``fact_batches`` hash batches of (order_id, product_id), so a restart
    redoes at most one batch. ``stop_after`` stops the job on purpose after
    that many folders (a test hook for restarts).
    """
    start = wh.current_version()
    base = wh.manifest(start)
    if run_id in set(wh.manifest(start).get("_runs", [])):
        log.info("run %s already published", run_id)
        return LoadResult(_counts(spark, wh, start, start), start)
    written = 0

    def once(df: DataFrame, folder: str) -> DataFrame:
        nonlocal written
        write_once(df, folder)
        written += 1
        if stop_after is not None and written >= stop_after:
            raise Stopped(f"stopped after {written} folders")
        return spark.read.parquet(folder)

    raw = read_table(spark, raw_path, schemas.RAW_SALES, "raw_ecommerce_data")
    run = unfinished_run(run_id, start, fact_batches, raw)

    def folder(name: str, part: str = "rows") -> str:
        return wh.data_folder(name, run, part)

    staging = once(cleaning.clean_sales(raw), folder("staging"))
    once(cleaning.quarantined_rows(raw), folder("quarantine"))

    old = {n: wh.table(n, start) for n in WAREHOUSE_TABLES}
    once(new_customers(old["wh_customers"], staging), folder("wh_customers"))
    once(new_salespersons(old["wh_salespersons"], staging), folder("wh_salespersons"))
    once(merge_products(old["wh_products"], staging), folder("wh_products"))
    new_dates = once(new_date_pairs(old["wh_dates"], staging), folder("wh_dates"))
    merged_dates = old["wh_dates"].unionByName(new_dates)

    fact_parts = []
    for b in range(fact_batches):
        part = folder("wh_fact_sales", f"batch-{b:04d}")
        once(new_fact_lines(old["wh_fact_sales"], staging, merged_dates, b, fact_batches), part)
        fact_parts.append(part)
    merged_fact = old["wh_fact_sales"].unionByName(spark.read.parquet(*fact_parts))
    once(new_locations(old["wh_locations"], merged_fact, staging), folder("wh_locations"))

    tables = {
        "wh_customers": base["wh_customers"] + [folder("wh_customers")],
        "wh_salespersons": base["wh_salespersons"] + [folder("wh_salespersons")],
        "wh_products": [folder("wh_products")],
        "wh_dates": base["wh_dates"] + [folder("wh_dates")],
        "wh_fact_sales": base["wh_fact_sales"] + fact_parts,
        "wh_locations": base["wh_locations"] + [folder("wh_locations")],
        "_runs": [*base.get("_runs", []), run_id],
    }
    version = wh.publish(tables, expected_version=start)
    return LoadResult(_counts(spark, wh, start, version), version)


def _counts(spark: SparkSession, wh: Warehouse, before: int | None, after: int | None) -> DataFrame:
    """(table_name, rows_before, rows_after, rows_added) from two published versions, one job."""
    parts = []
    for n in WAREHOUSE_TABLES:
        b = wh.table(n, before).select(F.lit(n).alias("table_name"), F.lit(True).alias("_before"))
        a = wh.table(n, after).select(F.lit(n).alias("table_name"), F.lit(False).alias("_before"))
        parts += [b, a]
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    counted = tagged.groupBy("table_name").agg(
        F.count_if(F.col("_before")).alias("rows_before"), F.count_if(~F.col("_before")).alias("rows_after"))
    return counted.select("table_name", "rows_before", "rows_after",
                          (F.col("rows_after") - F.col("rows_before")).alias("rows_added"))


def restartable_fact_load(spark: SparkSession, raw_path: str, wh: Warehouse, run_id: str,
                          batches: int = 4, stop_after: int | None = None) -> DataFrame:
    """Load only the fact (and the dates it needs) with resumable batches; returns the published fact."""
    start = wh.current_version()
    base = wh.manifest(start)
    if run_id not in set(base.get("_runs", [])):
        written = 0

        def once(df: DataFrame, folder: str) -> DataFrame:
            nonlocal written
            write_once(df, folder)
            written += 1
            if stop_after is not None and written >= stop_after:
                raise Stopped(f"stopped after {written} folders")
            return spark.read.parquet(folder)

        raw = read_table(spark, raw_path, schemas.RAW_SALES, "raw_ecommerce_data")
        run = unfinished_run(run_id, start, batches, raw)
        staging = once(cleaning.clean_sales(raw), wh.data_folder("staging", run))
        old_dates, old_fact = wh.table("wh_dates", start), wh.table("wh_fact_sales", start)
        new_dates = once(new_date_pairs(old_dates, staging), wh.data_folder("wh_dates", run))
        merged_dates = old_dates.unionByName(new_dates)
        parts = []
        for b in range(batches):
            part = wh.data_folder("wh_fact_sales", run, f"batch-{b:04d}")
            once(new_fact_lines(old_fact, staging, merged_dates, b, batches), part)
            parts.append(part)
        wh.publish({
            "wh_dates": base["wh_dates"] + [wh.data_folder("wh_dates", run)],
            "wh_fact_sales": base["wh_fact_sales"] + parts,
            "_runs": [*base.get("_runs", []), run_id],
        }, expected_version=start)
    return wh.table("wh_fact_sales")


# ---------------------------------------------------------------- queries over a data folder


def _inputs(spark: SparkSession, data_dir: str, written: bool = False):
    """Staging (lazy, or written once when ``written``) and the warehouse tables."""
    staging = cleaning.staged(spark, data_dir) if written else cleaning.staging(spark, data_dir)
    wh = {n: load(spark, data_dir, n) for n in WAREHOUSE_TABLES}
    return staging, wh


def _appended(spark: SparkSession, data_dir: str, name: str, rows: DataFrame) -> DataFrame:
    """Add ``rows`` to a warehouse table that starts as the one in ``data_dir``; returns the whole table."""
    wh = bootstrap(spark, work_dir(spark, "merge"), data_dir, [name])
    return append_rows_to(wh, name, conform(rows, schemas.WAREHOUSE[name]))


def run_merge_customers_into_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    staging, wh = _inputs(spark, data_dir)
    return _appended(spark, data_dir, "wh_customers", new_customers(wh["wh_customers"], staging))


def run_merge_products_into_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices of loaded products change, so the whole table is written."""
    staging, wh = _inputs(spark, data_dir)
    merged = conform(merge_products(wh["wh_products"], staging), schemas.DIM_PRODUCTS)
    return publish_tables(Warehouse(spark, work_dir(spark, "merge")), {"wh_products": merged})["wh_products"]


def run_merge_salespersons_into_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    staging, wh = _inputs(spark, data_dir)
    return _appended(spark, data_dir, "wh_salespersons", new_salespersons(wh["wh_salespersons"], staging))


def run_merge_dates_into_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    staging, wh = _inputs(spark, data_dir)
    return _appended(spark, data_dir, "wh_dates", new_date_pairs(wh["wh_dates"], staging))


def run_merge_fact_into_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    staging, wh = _inputs(spark, data_dir)
    lines = new_fact_lines(wh["wh_fact_sales"], staging, merge_dates(wh["wh_dates"], staging))
    return _appended(spark, data_dir, "wh_fact_sales", lines)


def run_merge_locations_into_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    staging, wh = _inputs(spark, data_dir, written=True)
    buyers = merged_customers(wh["wh_fact_sales"], staging)
    return _appended(spark, data_dir, "wh_locations", new_locations(wh["wh_locations"], buyers, staging))


def run_incremental_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly load into a warehouse that starts as the tables in ``data_dir``."""
    wh = bootstrap(spark, work_dir(spark, "warehouse"), data_dir, WAREHOUSE_TABLES)
    raw = f"{data_dir.rstrip('/')}/raw_ecommerce_data.parquet"
    return load_delivery(spark, raw, wh, run_id="delivery").counts


def run_restartable_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = bootstrap(spark, work_dir(spark, "warehouse"), data_dir, WAREHOUSE_TABLES)
    raw = f"{data_dir.rstrip('/')}/raw_ecommerce_data.parquet"
    return restartable_fact_load(spark, raw, wh, run_id="delivery")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_MERGE_CTE_SQL = star._STAR_CTE_SQL + """
, p AS (
  SELECT l.product_id, l.product_name, l.category, l.sub_category, pr.unit_price::DECIMAL(19,4) AS unit_price
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY """ + star._LATEST_ORDER + """) AS rn
        FROM staging WHERE product_id IS NOT NULL) WHERE rn = 1) l
  LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY """ + star._LATEST_ORDER + """) AS rn
        FROM staging WHERE product_id IS NOT NULL AND unit_price IS NOT NULL) WHERE rn = 1) pr USING (product_id)
),
new_pairs AS (
  SELECT DISTINCT order_date, delivery_date FROM staging s
  WHERE NOT EXISTS (SELECT 1 FROM wh_dates w WHERE w.order_date = s.order_date AND w.delivery_date = s.delivery_date)
),
md AS (
  SELECT * FROM wh_dates
  UNION ALL
  SELECT (SELECT coalesce(max(date_id), 0) FROM wh_dates) + row_number() OVER (ORDER BY order_date, delivery_date),
         order_date, delivery_date, year(order_date)::INTEGER, month(order_date)::INTEGER, quarter(order_date)::INTEGER
  FROM new_pairs
),
mf AS (
  SELECT * FROM wh_fact_sales
  UNION ALL
  SELECT s.order_id, s.customer_id, s.product_id, s.salesperson_id, k.date_id, s.order_quantity, s.total_price,
         s.discount, s.return_status
  FROM staging s JOIN (SELECT order_date, min(date_id) AS date_id FROM md GROUP BY 1) k USING (order_date)
  WHERE s.order_id IS NOT NULL AND s.product_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM wh_fact_sales w WHERE w.order_id = s.order_id AND w.product_id = s.product_id)
)
"""

MERGE_CUSTOMERS_INTO_WAREHOUSE_SQL = _MERGE_CTE_SQL + """
SELECT * FROM wh_customers
UNION ALL SELECT * FROM k WHERE NOT EXISTS (SELECT 1 FROM wh_customers w WHERE w.customer_id = k.customer_id)
"""

MERGE_SALESPERSONS_INTO_WAREHOUSE_SQL = _MERGE_CTE_SQL + """
, sp AS (SELECT salesperson_id, salesperson_name FROM (
  SELECT *, row_number() OVER (PARTITION BY salesperson_id ORDER BY """ + star._LATEST_ORDER + """) AS rn
  FROM staging WHERE salesperson_id IS NOT NULL) WHERE rn = 1)
SELECT * FROM wh_salespersons
UNION ALL SELECT * FROM sp WHERE NOT EXISTS (SELECT 1 FROM wh_salespersons w WHERE w.salesperson_id = sp.salesperson_id)
"""

MERGE_PRODUCTS_INTO_WAREHOUSE_SQL = _MERGE_CTE_SQL + """
, added AS (
  SELECT * FROM wh_products
  UNION ALL SELECT * FROM p WHERE NOT EXISTS (SELECT 1 FROM wh_products w WHERE w.product_id = p.product_id)
)
SELECT a.product_id, a.product_name, a.category, a.sub_category,
       coalesce(p.unit_price, a.unit_price)::DECIMAL(19,4) AS unit_price
FROM added a LEFT JOIN p ON p.product_id = a.product_id
"""

MERGE_DATES_INTO_WAREHOUSE_SQL = _MERGE_CTE_SQL + "SELECT * FROM md"

MERGE_FACT_INTO_WAREHOUSE_SQL = _MERGE_CTE_SQL + "SELECT * FROM mf"

RESTARTABLE_FACT_LOAD_SQL = MERGE_FACT_INTO_WAREHOUSE_SQL

MERGE_LOCATIONS_INTO_WAREHOUSE_SQL = _MERGE_CTE_SQL + """
, buyers AS (
  SELECT DISTINCT customer_id FROM mf m
  WHERE NOT EXISTS (SELECT 1 FROM wh_locations w WHERE w.customer_id = m.customer_id)
)
SELECT * FROM wh_locations
UNION ALL
SELECT (SELECT coalesce(max(location_id), 0) FROM wh_locations) + row_number() OVER (ORDER BY b.customer_id),
       b.customer_id, coalesce(k.city, 'Unknown'), coalesce(k.state, 'Unknown'), 'Unknown', coalesce(k.region, 'Unknown')
FROM buyers b LEFT JOIN k USING (customer_id)
"""

INCREMENTAL_WAREHOUSE_LOAD_SQL = MERGE_LOCATIONS_INTO_WAREHOUSE_SQL.split("SELECT * FROM wh_locations\nUNION ALL")[0] + """
, ml AS (
  SELECT location_id FROM wh_locations
  UNION ALL SELECT NULL FROM buyers
),
mc AS (
  SELECT customer_id FROM wh_customers
  UNION ALL SELECT customer_id FROM k WHERE NOT EXISTS (SELECT 1 FROM wh_customers w WHERE w.customer_id = k.customer_id)
),
ms AS (
  SELECT salesperson_id FROM wh_salespersons
  UNION ALL SELECT DISTINCT salesperson_id FROM staging s WHERE salesperson_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM wh_salespersons w WHERE w.salesperson_id = s.salesperson_id)
),
mp AS (
  SELECT product_id FROM wh_products
  UNION ALL SELECT product_id FROM p WHERE NOT EXISTS (SELECT 1 FROM wh_products w WHERE w.product_id = p.product_id)
),
c AS (
  SELECT 'wh_customers' AS table_name, (SELECT count(*) FROM wh_customers) AS rows_before, (SELECT count(*) FROM mc) AS rows_after
  UNION ALL SELECT 'wh_products', (SELECT count(*) FROM wh_products), (SELECT count(*) FROM mp)
  UNION ALL SELECT 'wh_salespersons', (SELECT count(*) FROM wh_salespersons), (SELECT count(*) FROM ms)
  UNION ALL SELECT 'wh_dates', (SELECT count(*) FROM wh_dates), (SELECT count(*) FROM md)
  UNION ALL SELECT 'wh_locations', (SELECT count(*) FROM wh_locations), (SELECT count(*) FROM ml)
  UNION ALL SELECT 'wh_fact_sales', (SELECT count(*) FROM wh_fact_sales), (SELECT count(*) FROM mf)
)
SELECT table_name, rows_before::BIGINT AS rows_before, rows_after::BIGINT AS rows_after,
       (rows_after - rows_before)::BIGINT AS rows_added FROM c
"""

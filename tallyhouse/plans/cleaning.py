"""Cleaning the raw order delivery into the staging table.

Steps, in this order (the order matters):

1. Read both dates from text: ``d-M-yyyy`` or ``yyyy-MM-dd`` after stripping
   spaces; anything else, impossible dates included, is null.
2. Drop rows where either date is null.
3. Fill defaults: customer ``'Unknown'``, return status ``'Not Returned'``,
   discount 0; then make the discount non-negative.
4. Swap the two dates where the order date is after the delivery date.
5. Remove repeated orders: by default every row of an order id seen more than
   once goes (all copies); ``keep_first`` keeps one row per order id instead.
   Rows without an order id always stay.
6. Trim and upper-case the descriptive text columns.

Everything is one lazy plan. Only order ids, and the few whole rows whose id may
be repeated, are shuffled. ``run_clean_job`` also writes the
staging table, a backup copy and the quarantined rows.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_day_first_date
from tallyhouse.functions.ordering import newest_first, oldest_first
from tallyhouse.functions.text import standardize
from tallyhouse.operators.dedupe import (drop_repeated_keys, first_per_key, latest_per_key, on_newest_dates, repeated_keys,
                                         split_by_keys)
from tallyhouse.session import work_dir
from tallyhouse.sources import schemas
from tallyhouse.sources.tables import load, read_table
from tallyhouse.sources.warehouse import write_table

log = logging.getLogger("tallyhouse")

RAW_COLUMNS = schemas.columns(schemas.RAW_SALES)
STAGING_COLUMNS = schemas.columns(schemas.STAGING)

# Columns trimmed and upper-cased at the end of the cleaning.
STANDARDIZED = ["category", "sub_category", "payment_method", "city", "state", "region"]

# Defaults for missing values.
UNKNOWN_CUSTOMER = "Unknown"
NOT_RETURNED = "Not Returned"


@dataclass(frozen=True)
class CleanConfig:
    """``duplicates``: 'drop_all' removes every copy of a repeated order id;
    'keep_first' keeps one (smallest customer id, then earliest order date,
    earliest arrival, then the other columns; nulls last)."""

    duplicates: str = "drop_all"


def with_parsed_dates(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``_order_date`` / ``_delivery_date`` parsed from the text."""
    return raw.withColumns(
        {
            "_order_date": parse_day_first_date(F.col("order_date")),
            "_delivery_date": parse_day_first_date(F.col("delivery_date")),
        }
    )


def _dates_valid() -> Column:
    return F.col("_order_date").isNotNull() & F.col("_delivery_date").isNotNull()


def repaired_rows(raw: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Steps 1-4: dated rows with defaults filled, discounts fixed, dates in order.

    Columns named in ``also`` pass through as they are. Both dates are swapped in one projection, so each side reads the other's
    original value.
    """
    parsed = with_parsed_dates(raw).where(_dates_valid())
    od, dd = F.col("_order_date"), F.col("_delivery_date")
    swap = od > dd
    replaced = {
        "customer_id": F.coalesce(F.col("customer_id"), F.lit(UNKNOWN_CUSTOMER)),
        "order_date": F.when(swap, dd).otherwise(od),
        "delivery_date": F.when(swap, od).otherwise(dd),
        "discount": F.abs(F.coalesce(F.col("discount"), F.lit(Decimal("0.00")))).cast("decimal(5,2)"),
        "return_status": F.coalesce(F.col("return_status"), F.lit(NOT_RETURNED)),
    }
    return parsed.select(*[replaced.get(c, F.col(c)).alias(c) for c in [*RAW_COLUMNS, *also]])


def standardize_text(df: DataFrame) -> DataFrame:
    """Step 6: trim and upper-case the descriptive text columns."""
    return df.withColumns({c: standardize(F.col(c)) for c in STANDARDIZED})


def keep_first_order(columns: list[str]) -> list[Column]:
    """Which copy of a repeated order survives in 'keep_first' mode."""
    return oldest_first(["customer_id", "order_date", "loaded_at"], [c for c in columns if c != "order_id"])


def clean_sales(raw: DataFrame, cfg: CleanConfig = CleanConfig()) -> DataFrame:
    """The staging rows for a raw delivery (steps 1-6)."""
    repaired = repaired_rows(raw)
    if cfg.duplicates == "drop_all":
        deduped = drop_repeated_keys(repaired, ["order_id"], source=raw)
    elif cfg.duplicates == "keep_first":
        deduped = first_per_key(repaired, ["order_id"], keep_first_order(RAW_COLUMNS), source=raw)
    else:
        raise ValueError(f"unknown duplicates mode {cfg.duplicates!r}")
    return standardize_text(deduped).select(*STAGING_COLUMNS)


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Every raw row the default cleaning removes, as it arrived, with ``reason``.

    'invalid_date' when either date is missing or unreadable; otherwise
    'repeated_order_id'. Exact copies appear as often as they occur.
    """
    parsed = with_parsed_dates(raw)
    invalid = parsed.where(~_dates_valid()).select(*RAW_COLUMNS, F.lit("invalid_date").alias("reason"))
    valid = parsed.where(_dates_valid())
    repeated_ids = repeated_keys(valid.where(F.col("order_id").isNotNull()).select("order_id"), ["order_id"])
    suspects, _ = split_by_keys(valid, repeated_ids.select("order_id"), ["order_id"])
    repeated = suspects.join(repeated_ids.select("order_id"), "order_id", "left_semi").select(
        *RAW_COLUMNS, F.lit("repeated_order_id").alias("reason")
    )
    return invalid.unionByName(repeated)


def latest_order_per_customer(staging: DataFrame) -> DataFrame:
    """Each customer's latest staging row (newest order date, then order id, then the rest)."""
    return latest_per_key(on_newest_dates(staging, ["customer_id"], "order_date"), ["customer_id"],
                          newest_first(["order_date", "order_id"], STAGING_COLUMNS))


# Data rules checked on the raw delivery before any cleaning.
RAW_RULES = [
    "order_id_repeated",
    "customer_id_null",
    "product_id_null",
    "order_date_invalid",
    "delivery_date_invalid",
    "dates_reversed",
    "discount_null",
    "discount_negative",
    "return_status_null",
]


def raw_rule_violations(raw: DataFrame) -> DataFrame:
    """Rows breaking each rule the cleaning repairs or removes: (rule, failing_rows)."""
    parsed = with_parsed_dates(raw)
    od, dd = F.col("_order_date"), F.col("_delivery_date")
    per_row = parsed.agg(
        F.count_if(F.col("customer_id").isNull()).alias("customer_id_null"),
        F.count_if(F.col("product_id").isNull()).alias("product_id_null"),
        F.count_if(od.isNull()).alias("order_date_invalid"),
        F.count_if(dd.isNull()).alias("delivery_date_invalid"),
        F.count_if(od > dd).alias("dates_reversed"),
        F.count_if(F.col("discount").isNull()).alias("discount_null"),
        F.count_if(F.col("discount") < 0).alias("discount_negative"),
        F.count_if(F.col("return_status").isNull()).alias("return_status_null"),
    )
    rules = per_row.unpivot([], [r for r in RAW_RULES if r != "order_id_repeated"], "rule", "failing_rows")
    repeated = (
        repeated_keys(raw.where(F.col("order_id").isNotNull()).select("order_id"), ["order_id"])
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failing_rows"))
        .select(F.lit("order_id_repeated").alias("rule"), "failing_rows")
    )
    return repeated.unionByName(rules).select("rule", F.col("failing_rows").cast("bigint"))


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column in one pass: (column_name, null_count); blank text is not null."""
    cols = df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c.lower()) for c in cols])
    return counts.unpivot([], [c.lower() for c in cols], "column_name", "null_count").select(
        "column_name", F.col("null_count").cast("bigint")
    )


def row_loss(raw: DataFrame, staging: DataFrame) -> DataFrame:
    """One row: raw_rows, staging_rows, removed_rows, from a single aggregate."""
    tagged = raw.select(F.lit(True).alias("_raw")).unionByName(staging.select(F.lit(False).alias("_raw")))
    return tagged.agg(
        F.count_if(F.col("_raw")).alias("raw_rows"), F.count_if(~F.col("_raw")).alias("staging_rows")
    ).select("raw_rows", "staging_rows", (F.col("raw_rows") - F.col("staging_rows")).alias("removed_rows"))


def preview(df: DataFrame, n: int = 100) -> DataFrame:
    """First ``n`` rows by arrival, then order id, then the other columns; repeatable."""
    return df.orderBy(*oldest_first(["loaded_at", "order_id"], df.columns)).limit(n)


# ---------------------------------------------------------------- jobs


def raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw delivery, read with its declared schema (fails on a schema change)."""
    return load(spark, data_dir, "raw_ecommerce_data")


def staging(spark: SparkSession, data_dir: str, cfg: CleanConfig = CleanConfig()) -> DataFrame:
    """The cleaned staging rows of the delivery in ``data_dir`` (lazy)."""
    return clean_sales(raw_sales(spark, data_dir), cfg)


def staged(spark: SparkSession, data_dir: str, cfg: CleanConfig = CleanConfig()) -> DataFrame:
    """Staging written once to a new folder under the shared work folder, read back.

    For jobs that read staging many times (the merges, iterative clustering,
    model training): the raw scan and the dedupe shuffle then run once instead
    of once per use, later reads are parallel and column-pruned, and the
    written copy cuts the lineage. Jobs with two light uses stay one lazy plan,
    where writing every column costs more than the repeated pass.
    """
    path = f"{work_dir(spark, 'staging')}/staging"
    write_table(staging(spark, data_dir, cfg), path)
    return spark.read.parquet(path)


@dataclass
class CleanResult:
    staging: DataFrame
    backup_path: str
    quarantine_path: str
    counts: DataFrame


def run_clean_job(
    spark: SparkSession, raw_path: str, out_dir: str, cfg: CleanConfig = CleanConfig(), fmt: str = "parquet",
    quarantine: bool = True,
) -> CleanResult:
    """Clean a raw delivery and write staging, its backup and the quarantined rows.

    Output folders under ``out_dir``: ``staging``, ``staging_backup`` and
    (with ``quarantine``) ``quarantine``. Returns the written staging table and
    the raw and staging row counts.
    """
    raw = read_table(spark, raw_path, schemas.RAW_SALES, "raw_ecommerce_data", fmt=fmt)
    staging_path, backup_path, quarantine_path = (f"{out_dir}/{n}" for n in ("staging", "staging_backup", "quarantine"))
    write_table(clean_sales(raw, cfg), staging_path)
    written = spark.read.parquet(staging_path)
    write_table(written, backup_path)
    if quarantine and cfg.duplicates == "drop_all":
        write_table(quarantined_rows(raw), quarantine_path)
    counts = row_loss(raw, written)
    log.info("cleaned %s: %s", raw_path, counts.first().asDict())
    return CleanResult(written, backup_path, quarantine_path, counts)


def run_clean_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the delivery, write staging, backup and quarantine; return staging."""
    out = work_dir(spark, "clean_raw_sales")
    return run_clean_job(spark, f"{data_dir.rstrip('/')}/raw_ecommerce_data.parquet", out).staging


def run_clean_raw_sales_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``run_clean_raw_sales`` but keeping one row of each repeated order id."""
    out = work_dir(spark, "clean_raw_sales_keep_first")
    raw_path = f"{data_dir.rstrip('/')}/raw_ecommerce_data.parquet"
    return run_clean_job(spark, raw_path, out, CleanConfig(duplicates="keep_first")).staging


def run_staging_latest_order_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_order_per_customer(staging(spark, data_dir))


def run_validate_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_rule_violations(raw_sales(spark, data_dir))


def run_quarantine_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The removed raw rows, written to their own table and returned from it."""
    path = f"{work_dir(spark, 'quarantine_raw_rows')}/quarantine"
    write_table(quarantined_rows(raw_sales(spark, data_dir)), path)
    return spark.read.parquet(path)


def run_raw_duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_keys(raw_sales(spark, data_dir).select("order_id"), ["order_id"]).select(
        "order_id", F.col("n").cast("bigint")
    )


def run_raw_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_counts(raw_sales(spark, data_dir))


def run_raw_row_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_sales(spark, data_dir)
    return row_loss(raw, clean_sales(raw))


def run_preview_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview(raw_sales(spark, data_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the raw table registered as ``raw_ecommerce_data``; the tests
# compare the Spark plans above with it.

STAGING_CTE_SQL = """
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(order_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
           THEN try_strptime(trim(order_date), '%d-%m-%Y')::DATE
         WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN try_strptime(trim(order_date), '%Y-%m-%d')::DATE END AS od,
    CASE WHEN regexp_full_match(trim(delivery_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
           THEN try_strptime(trim(delivery_date), '%d-%m-%Y')::DATE
         WHEN regexp_full_match(trim(delivery_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN try_strptime(trim(delivery_date), '%Y-%m-%d')::DATE END AS dd
  FROM raw_ecommerce_data
),
repaired AS (
  SELECT order_id, coalesce(customer_id, 'Unknown') AS customer_id, customer_name, product_id,
         product_name, category, sub_category, salesperson_id, salesperson_name,
         CASE WHEN od > dd THEN dd ELSE od END AS order_date,
         CASE WHEN od > dd THEN od ELSE dd END AS delivery_date,
         order_quantity, unit_price, total_price,
         abs(coalesce(discount, 0))::DECIMAL(5,2) AS discount,
         coalesce(return_status, 'Not Returned') AS return_status,
         payment_method, city, state, region, loaded_at
  FROM parsed WHERE od IS NOT NULL AND dd IS NOT NULL
),
unique_ids AS (
  SELECT order_id FROM repaired WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) = 1
),
staging AS (
  SELECT order_id, customer_id, customer_name, product_id, product_name,
         upper(trim(category)) AS category, upper(trim(sub_category)) AS sub_category,
         salesperson_id, salesperson_name, order_date, delivery_date, order_quantity,
         unit_price, total_price, discount, return_status,
         upper(trim(payment_method)) AS payment_method, upper(trim(city)) AS city,
         upper(trim(state)) AS state, upper(trim(region)) AS region, loaded_at
  FROM repaired
  WHERE order_id IS NULL OR order_id IN (SELECT order_id FROM unique_ids)
)
"""

CLEAN_RAW_SALES_SQL = STAGING_CTE_SQL + "SELECT * FROM staging"

CLEAN_RAW_SALES_KEEP_FIRST_SQL = STAGING_CTE_SQL.replace(
    """unique_ids AS (
  SELECT order_id FROM repaired WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) = 1
),""",
    """ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
    customer_id ASC NULLS LAST, order_date ASC NULLS LAST, loaded_at ASC NULLS LAST,
    customer_name ASC NULLS LAST, product_id ASC NULLS LAST, product_name ASC NULLS LAST,
    category ASC NULLS LAST, sub_category ASC NULLS LAST, salesperson_id ASC NULLS LAST,
    salesperson_name ASC NULLS LAST, delivery_date ASC NULLS LAST, order_quantity ASC NULLS LAST,
    unit_price ASC NULLS LAST, total_price ASC NULLS LAST, discount ASC NULLS LAST,
    return_status ASC NULLS LAST, payment_method ASC NULLS LAST, city ASC NULLS LAST,
    state ASC NULLS LAST, region ASC NULLS LAST) AS rn
  FROM repaired
),""",
).replace(
    """  FROM repaired
  WHERE order_id IS NULL OR order_id IN (SELECT order_id FROM unique_ids)""",
    """  FROM ranked
  WHERE order_id IS NULL OR rn = 1""",
) + "SELECT * FROM staging"

STAGING_LATEST_ORDER_ONLY_SQL = STAGING_CTE_SQL + """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
    order_date DESC NULLS LAST, order_id DESC NULLS LAST, customer_name DESC NULLS LAST,
    product_id DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST,
    sub_category DESC NULLS LAST, salesperson_id DESC NULLS LAST, salesperson_name DESC NULLS LAST,
    delivery_date DESC NULLS LAST, order_quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
    total_price DESC NULLS LAST, discount DESC NULLS LAST, return_status DESC NULLS LAST,
    payment_method DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
    region DESC NULLS LAST, loaded_at DESC NULLS LAST) AS rn
  FROM staging
) WHERE rn = 1
"""

QUARANTINE_RAW_ROWS_SQL = STAGING_CTE_SQL + """
, repeated_ids AS (
  SELECT order_id FROM repaired WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
)
SELECT * EXCLUDE (od, dd), 'invalid_date' AS reason FROM parsed WHERE od IS NULL OR dd IS NULL
UNION ALL
SELECT * EXCLUDE (od, dd), 'repeated_order_id' AS reason FROM parsed
WHERE od IS NOT NULL AND dd IS NOT NULL AND order_id IN (SELECT order_id FROM repeated_ids)
"""

VALIDATE_RAW_ORDERS_SQL = STAGING_CTE_SQL + """
SELECT 'order_id_repeated' AS rule, coalesce(sum(n), 0)::BIGINT AS failing_rows FROM (
  SELECT count(*) AS n FROM raw_ecommerce_data WHERE order_id IS NOT NULL
  GROUP BY order_id HAVING count(*) > 1)
UNION ALL SELECT 'customer_id_null', count(*) FILTER (WHERE customer_id IS NULL) FROM parsed
UNION ALL SELECT 'product_id_null', count(*) FILTER (WHERE product_id IS NULL) FROM parsed
UNION ALL SELECT 'order_date_invalid', count(*) FILTER (WHERE od IS NULL) FROM parsed
UNION ALL SELECT 'delivery_date_invalid', count(*) FILTER (WHERE dd IS NULL) FROM parsed
UNION ALL SELECT 'dates_reversed', count(*) FILTER (WHERE od > dd) FROM parsed
UNION ALL SELECT 'discount_null', count(*) FILTER (WHERE discount IS NULL) FROM parsed
UNION ALL SELECT 'discount_negative', count(*) FILTER (WHERE discount < 0) FROM parsed
UNION ALL SELECT 'return_status_null', count(*) FILTER (WHERE return_status IS NULL) FROM parsed
"""

RAW_DUPLICATE_ORDER_IDS_SQL = """
SELECT order_id, count(*)::BIGINT AS n FROM raw_ecommerce_data GROUP BY order_id HAVING count(*) > 1
"""

RAW_NULL_COUNTS_SQL = """
UNPIVOT (
  SELECT
    count(*) FILTER (WHERE order_id IS NULL) AS order_id,
    count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
    count(*) FILTER (WHERE customer_name IS NULL) AS customer_name,
    count(*) FILTER (WHERE product_id IS NULL) AS product_id,
    count(*) FILTER (WHERE product_name IS NULL) AS product_name,
    count(*) FILTER (WHERE category IS NULL) AS category,
    count(*) FILTER (WHERE sub_category IS NULL) AS sub_category,
    count(*) FILTER (WHERE salesperson_id IS NULL) AS salesperson_id,
    count(*) FILTER (WHERE salesperson_name IS NULL) AS salesperson_name,
    count(*) FILTER (WHERE order_date IS NULL) AS order_date,
    count(*) FILTER (WHERE delivery_date IS NULL) AS delivery_date,
    count(*) FILTER (WHERE order_quantity IS NULL) AS order_quantity,
    count(*) FILTER (WHERE unit_price IS NULL) AS unit_price,
    count(*) FILTER (WHERE total_price IS NULL) AS total_price,
    count(*) FILTER (WHERE discount IS NULL) AS discount,
    count(*) FILTER (WHERE return_status IS NULL) AS return_status,
    count(*) FILTER (WHERE payment_method IS NULL) AS payment_method,
    count(*) FILTER (WHERE city IS NULL) AS city,
    count(*) FILTER (WHERE state IS NULL) AS state,
    count(*) FILTER (WHERE region IS NULL) AS region,
    count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at
  FROM raw_ecommerce_data
) ON COLUMNS(*) INTO NAME column_name VALUE null_count
"""

RAW_ROW_LOSS_SQL = STAGING_CTE_SQL + """
SELECT r.n AS raw_rows, s.n AS staging_rows, r.n - s.n AS removed_rows
FROM (SELECT count(*)::BIGINT AS n FROM raw_ecommerce_data) r, (SELECT count(*)::BIGINT AS n FROM staging) s
"""

PREVIEW_RAW_ORDERS_SQL = """
SELECT * FROM raw_ecommerce_data ORDER BY
  loaded_at ASC NULLS LAST, order_id ASC NULLS LAST, customer_id ASC NULLS LAST,
  customer_name ASC NULLS LAST, product_id ASC NULLS LAST, product_name ASC NULLS LAST,
  category ASC NULLS LAST, sub_category ASC NULLS LAST, salesperson_id ASC NULLS LAST,
  salesperson_name ASC NULLS LAST, order_date ASC NULLS LAST, delivery_date ASC NULLS LAST,
  order_quantity ASC NULLS LAST, unit_price ASC NULLS LAST, total_price ASC NULLS LAST,
  discount ASC NULLS LAST, return_status ASC NULLS LAST, payment_method ASC NULLS LAST,
  city ASC NULLS LAST, state ASC NULLS LAST, region ASC NULLS LAST
LIMIT 100
"""

PAYMENT_METHOD_MIX_SQL = STAGING_CTE_SQL + """
SELECT payment_method, count(*)::BIGINT AS lines, count(DISTINCT order_id)::BIGINT AS orders,
       coalesce(sum(total_price), 0)::DOUBLE AS revenue,
       coalesce(sum(total_price * (1 - discount)), 0)::DOUBLE AS net_revenue,
       (count(*) FILTER (WHERE return_status = 'Returned'))::DOUBLE / count(*) AS return_rate
FROM staging GROUP BY payment_method
"""

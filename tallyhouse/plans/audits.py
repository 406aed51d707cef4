"""Data-quality audits of the warehouse and of a delivery against it.

Each audit returns the offending rows or counts as a DataFrame; nothing is
collected to the driver. Audits over several tables are unions of per-table
plans, which Spark runs as one job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans import cleaning
from tallyhouse.sources.schemas import WAREHOUSE, WAREHOUSE_KEYS
from tallyhouse.sources.tables import load

DIMENSION_AUDIT = ["wh_customers", "wh_products", "wh_salespersons", "wh_dates", "wh_fact_sales"]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _as_text(c: Column) -> Column:
    return c.cast("string")


def duplicate_key_values(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """(table_name, key_value, n) for key values on more than one row; nulls group together."""
    parts = [
        tables[name].groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        .select(F.lit(name).alias("table_name"), _as_text(F.col("_k")).alias("key_value"), "n")
        for name, key in keys.items()
    ]
    return _union(parts)


def null_key_counts(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """(table_name, null_keys): always one row per table, 0 when clean."""
    parts = [
        tables[name].agg(F.count_if(F.col(key).isNull()).alias("null_keys")).select(
            F.lit(name).alias("table_name"), "null_keys")
        for name, key in keys.items()
    ]
    return _union(parts).select("table_name", F.col("null_keys").cast("bigint"))


# Fact foreign keys and the dimension key each must resolve to.
FACT_REFERENCES = [
    ("customer_id", "wh_customers", "customer_id"),
    ("product_id", "wh_products", "product_id"),
    ("salesperson_id", "wh_salespersons", "salesperson_id"),
    ("date_id", "wh_dates", "date_id"),
]


def orphan_lines(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row per fact line and foreign key with no dimension row; a null key counts.

    An anti join keeps null keys by itself (null equals nothing). Dimension
    keys are made distinct first so the join never multiplies lines.
    """
    parts = []
    for col, dim, key in FACT_REFERENCES:
        known = dims[dim].select(F.col(key).alias(col)).where(F.col(col).isNotNull()).distinct()
        parts.append(
            fact.select("order_id", "product_id", col).join(known, col, "left_anti").select(
                "order_id", "product_id", F.lit(col).alias("fk_column"), _as_text(F.col(col)).alias("fk_value"))
        )
    return _union(parts)


def unmapped_order_dates(staging: DataFrame, dates: DataFrame) -> DataFrame:
    """Staging rows whose order date matches no non-null order date of ``dates`` (not distinct)."""
    known = dates.select("order_date").where(F.col("order_date").isNotNull()).distinct()
    return staging.join(known, "order_date", "left_anti").select(*staging.columns)


def dateless_date_keys(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Fact lines whose date key names a date row without an order date (one row per pair)."""
    blank = dates.where(F.col("order_date").isNull()).select("date_id")
    return fact.join(blank, "date_id").select("order_id", "product_id", "date_id")


def incomplete_locations(locations: DataFrame) -> DataFrame:
    """Location rows missing city, state, country or region; 'Unknown' counts as present."""
    parts = ["city", "state", "country", "region"]
    return locations.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in parts]))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in tables.items()]
    return _union(parts).select("table_name", F.col("row_count").cast("bigint"))


def profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column: table, name, Spark type, 1-based position, table rows, nulls.

    One aggregate pass per table counts rows and every column's nulls; the
    results are unpivoted into one row per column.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}")
                                                              for i, c in enumerate(cols)])
        meta = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                     F.lit(i + 1).alias("position"), F.col(f"_n{i}").alias("null_count"))
            for i, c in enumerate(cols)
        ])
        parts.append(counts.select(F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"),
                                   F.inline(meta)))
    return _union(parts).select(
        "table_name", "column_name", "data_type", F.col("position").cast("int"),
        F.col("row_count").cast("bigint"), F.col("null_count").cast("bigint"))


def missing_keys(values: DataFrame, known: DataFrame, value_col: str, key_col: str, label: str) -> DataFrame:
    """Distinct ``value_col`` values equal to no ``key_col`` of ``known``; a null is reported once."""
    ref = known.select(F.col(key_col).alias(value_col)).where(F.col(value_col).isNotNull()).distinct()
    return values.select(value_col).distinct().join(ref, value_col, "left_anti").select(
        F.lit(label).alias("dimension"), F.col(value_col).alias("key_value"))


def not_in(values: DataFrame, known: DataFrame, col: str, key: str) -> DataFrame:
    """Distinct values x of ``col`` with ``x NOT IN (SELECT key FROM known)`` true.

    SQL three-valued logic: any null in ``known`` makes every test unknown, so
    the result is empty; a null x qualifies only against an empty ``known``.
    Written as an anti join plus two scalar checks instead of SQL's null-aware
    anti join, which Spark can only run by broadcasting ``known`` (or a nested
    loop when it is large).
    """
    stats = known.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(key).isNull()).alias("nulls"))
    n_rows, n_nulls = stats.select("rows").scalar(), stats.select("nulls").scalar()
    ref = known.select(F.col(key).alias(col)).where(F.col(col).isNotNull()).distinct()
    candidates = values.select(col).distinct().join(ref, col, "left_anti")
    return candidates.where((n_nulls == 0) & (F.col(col).isNotNull() | (n_rows == 0)))


# ---------------------------------------------------------------- declared constraints

# (rule, table, column or column list, limit) for every declared constraint.
LENGTH_RULES = [
    *[("wh_customers", c, 50) for c in ["customer_id"]],
    *[("wh_products", c, 50) for c in ["product_id"]],
    *[("wh_salespersons", c, 50) for c in ["salesperson_id"]],
    *[("wh_locations", c, 50) for c in ["customer_id"]],
    *[("wh_fact_sales", c, 50) for c in ["order_id", "customer_id", "product_id", "salesperson_id", "return_status"]],
    *[("wh_customers", c, 255) for c in ["customer_name", "city", "state", "region"]],
    ("wh_products", "product_name", 255),
    ("wh_salespersons", "salesperson_name", 255),
    *[("wh_products", c, 100) for c in ["category", "sub_category"]],
    *[("wh_locations", c, 100) for c in ["city", "state", "country", "region"]],
]

NOT_NULL_RULES = [
    ("wh_customers", "customer_id"), ("wh_products", "product_id"), ("wh_salespersons", "salesperson_id"),
    ("wh_dates", "date_id"), ("wh_locations", "location_id"), ("wh_fact_sales", "order_id"),
    ("wh_fact_sales", "product_id"),
]

UNIQUE_RULES = [
    ("wh_customers", ["customer_id"]), ("wh_products", ["product_id"]), ("wh_salespersons", ["salesperson_id"]),
    ("wh_dates", ["date_id"]), ("wh_locations", ["location_id"]), ("wh_fact_sales", ["order_id", "product_id"]),
    ("wh_locations", ["customer_id"]),
]

REFERENCE_RULES = [
    *[("wh_fact_sales", col, dim, key) for col, dim, key in FACT_REFERENCES],
    ("wh_locations", "customer_id", "wh_customers", "customer_id"),
]


def _short(name: str) -> str:
    return name[len("wh_"):] if name.startswith("wh_") else name


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(rule, table_name, column_name, violations) for every declared rule, 0 when met.

    Not-null and length rules of a table share one aggregate pass. Unique
    counts the rows whose non-null key repeats; references count non-null
    values with no parent key; nulls never break a reference or a length.
    """
    parts = []
    per_table: dict[str, list[tuple[str, str, Column]]] = {}
    for t, c in NOT_NULL_RULES:
        per_table.setdefault(t, []).append(("not_null", c, F.col(c).isNull()))
    for t, c, limit in LENGTH_RULES:
        per_table.setdefault(t, []).append(("length", c, F.length(F.col(c)) > limit))
    for t, rules in per_table.items():
        counts = tables[t].agg(*[F.count_if(cond).alias(f"_{i}") for i, (_, _, cond) in enumerate(rules)])
        meta = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(c).alias("column_name"),
                                  F.col(f"_{i}").alias("violations")) for i, (r, c, _) in enumerate(rules)])
        parts.append(counts.select(F.inline(meta)).select(
            "rule", F.lit(_short(t)).alias("table_name"), "column_name", "violations"))
    for t, cols in UNIQUE_RULES:
        keyed = tables[t].where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
        dup = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        parts.append(dup.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations")).select(
            F.lit("unique").alias("rule"), F.lit(_short(t)).alias("table_name"),
            F.lit(",".join(cols)).alias("column_name"), "violations"))
    for t, col, dim, key in REFERENCE_RULES:
        known = tables[dim].select(F.col(key).alias(col)).where(F.col(col).isNotNull()).distinct()
        orphans = tables[t].select(col).where(F.col(col).isNotNull()).join(known, col, "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit("reference").alias("rule"), F.lit(_short(t)).alias("table_name"),
            F.lit(col).alias("column_name"), "violations"))
    return _union(parts).select("rule", "table_name", "column_name", F.col("violations").cast("bigint"))


class ConstraintsBroken(RuntimeError):
    """Publishing refused: a not-null, unique or reference rule is broken."""


def require_constraints(violations: DataFrame) -> None:
    """Fail when any not_null, unique or reference count is above 0 (lengths only warn)."""
    bad = violations.where(F.col("rule").isin("not_null", "unique", "reference") & (F.col("violations") > 0))
    found = bad.collect()
    if found:
        raise ConstraintsBroken(
            "; ".join(f"{r.rule} {r.table_name}.{r.column_name}: {r.violations}" for r in found))


# ---------------------------------------------------------------- queries over a data folder


def warehouse(spark: SparkSession, data_dir: str, names=None) -> dict[str, DataFrame]:
    return {n: load(spark, data_dir, n) for n in (names or WAREHOUSE)}


def run_audit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_key_values(warehouse(spark, data_dir, DIMENSION_AUDIT),
                                {n: WAREHOUSE_KEYS[n] for n in DIMENSION_AUDIT})


def run_audit_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_key_counts(warehouse(spark, data_dir, DIMENSION_AUDIT), {n: WAREHOUSE_KEYS[n] for n in DIMENSION_AUDIT})


def run_audit_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    t = warehouse(spark, data_dir, DIMENSION_AUDIT)
    return orphan_lines(t["wh_fact_sales"], t)


def run_audit_unmapped_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmapped_order_dates(cleaning.staging(spark, data_dir), load(spark, data_dir, "wh_dates"))


def run_audit_date_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return dateless_date_keys(load(spark, data_dir, "wh_fact_sales"), load(spark, data_dir, "wh_dates"))


def run_audit_incomplete_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return incomplete_locations(load(spark, data_dir, "wh_locations"))


def run_validate_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraint_violations(warehouse(spark, data_dir))


def run_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile(warehouse(spark, data_dir))


def run_table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_counts(warehouse(spark, data_dir))


def run_missing_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    s = cleaning.staging(spark, data_dir)
    t = warehouse(spark, data_dir, ["wh_customers", "wh_products", "wh_salespersons"])
    return _union([
        missing_keys(s, t["wh_customers"], "customer_id", "customer_id", "customers"),
        missing_keys(s, t["wh_products"], "product_id", "product_id", "products"),
        missing_keys(s, t["wh_salespersons"], "salesperson_id", "salesperson_id", "salespersons"),
    ])


def run_customers_not_in_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return not_in(cleaning.staging(spark, data_dir), load(spark, data_dir, "wh_customers"), "customer_id", "customer_id")


def run_unknown_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = load(spark, data_dir, "wh_fact_sales")
    return fact.where(F.col("customer_id") == F.lit("Unknown"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

AUDIT_DUPLICATE_KEYS_SQL = """
SELECT 'wh_customers' AS table_name, customer_id AS key_value, count(*)::BIGINT AS n FROM wh_customers GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'wh_products', product_id, count(*) FROM wh_products GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'wh_salespersons', salesperson_id, count(*) FROM wh_salespersons GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'wh_dates', date_id::VARCHAR, count(*) FROM wh_dates GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'wh_fact_sales', order_id, count(*) FROM wh_fact_sales GROUP BY 2 HAVING count(*) > 1
"""

AUDIT_NULL_KEYS_SQL = """
SELECT 'wh_customers' AS table_name, count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS null_keys FROM wh_customers
UNION ALL SELECT 'wh_products', count(*) FILTER (WHERE product_id IS NULL) FROM wh_products
UNION ALL SELECT 'wh_salespersons', count(*) FILTER (WHERE salesperson_id IS NULL) FROM wh_salespersons
UNION ALL SELECT 'wh_dates', count(*) FILTER (WHERE date_id IS NULL) FROM wh_dates
UNION ALL SELECT 'wh_fact_sales', count(*) FILTER (WHERE order_id IS NULL) FROM wh_fact_sales
"""

AUDIT_ORPHANS_SQL = """
SELECT order_id, product_id, 'customer_id' AS fk_column, customer_id AS fk_value FROM wh_fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM wh_customers d WHERE d.customer_id = f.customer_id)
UNION ALL SELECT order_id, product_id, 'product_id', product_id FROM wh_fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM wh_products d WHERE d.product_id = f.product_id)
UNION ALL SELECT order_id, product_id, 'salesperson_id', salesperson_id FROM wh_fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM wh_salespersons d WHERE d.salesperson_id = f.salesperson_id)
UNION ALL SELECT order_id, product_id, 'date_id', date_id::VARCHAR FROM wh_fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM wh_dates d WHERE d.date_id = f.date_id)
"""

AUDIT_UNMAPPED_DATES_SQL = cleaning.STAGING_CTE_SQL + """
SELECT * FROM staging s WHERE NOT EXISTS (SELECT 1 FROM wh_dates d WHERE d.order_date = s.order_date)
"""

AUDIT_DATE_MAPPING_SQL = """
SELECT f.order_id, f.product_id, f.date_id FROM wh_fact_sales f JOIN wh_dates d USING (date_id)
WHERE d.order_date IS NULL
"""

AUDIT_INCOMPLETE_LOCATIONS_SQL = """
SELECT * FROM wh_locations WHERE city IS NULL OR state IS NULL OR country IS NULL OR region IS NULL
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'wh_customers' AS table_name, count(*)::BIGINT AS row_count FROM wh_customers
UNION ALL SELECT 'wh_products', count(*) FROM wh_products
UNION ALL SELECT 'wh_salespersons', count(*) FROM wh_salespersons
UNION ALL SELECT 'wh_dates', count(*) FROM wh_dates
UNION ALL SELECT 'wh_locations', count(*) FROM wh_locations
UNION ALL SELECT 'wh_fact_sales', count(*) FROM wh_fact_sales
"""

MISSING_DIMENSION_KEYS_SQL = cleaning.STAGING_CTE_SQL + """
SELECT DISTINCT 'customers' AS dimension, customer_id AS key_value FROM staging s
WHERE NOT EXISTS (SELECT 1 FROM wh_customers d WHERE d.customer_id = s.customer_id)
UNION ALL SELECT DISTINCT 'products', product_id FROM staging s
WHERE NOT EXISTS (SELECT 1 FROM wh_products d WHERE d.product_id = s.product_id)
UNION ALL SELECT DISTINCT 'salespersons', salesperson_id FROM staging s
WHERE NOT EXISTS (SELECT 1 FROM wh_salespersons d WHERE d.salesperson_id = s.salesperson_id)
"""

CUSTOMERS_NOT_IN_DIMENSION_SQL = cleaning.STAGING_CTE_SQL + """
SELECT DISTINCT customer_id FROM staging WHERE customer_id NOT IN (SELECT customer_id FROM wh_customers)
"""

UNKNOWN_CUSTOMER_SALES_SQL = "SELECT * FROM wh_fact_sales WHERE customer_id = 'Unknown'"

VALIDATE_CONSTRAINTS_SQL = """
WITH lengths AS (
  SELECT 'length' AS rule, 'customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE length(customer_id) > 50) AS violations FROM wh_customers
  UNION ALL SELECT 'length', 'products', 'product_id', count(*) FILTER (WHERE length(product_id) > 50) FROM wh_products
  UNION ALL SELECT 'length', 'salespersons', 'salesperson_id', count(*) FILTER (WHERE length(salesperson_id) > 50) FROM wh_salespersons
  UNION ALL SELECT 'length', 'locations', 'customer_id', count(*) FILTER (WHERE length(customer_id) > 50) FROM wh_locations
  UNION ALL SELECT 'length', 'fact_sales', 'order_id', count(*) FILTER (WHERE length(order_id) > 50) FROM wh_fact_sales
  UNION ALL SELECT 'length', 'fact_sales', 'customer_id', count(*) FILTER (WHERE length(customer_id) > 50) FROM wh_fact_sales
  UNION ALL SELECT 'length', 'fact_sales', 'product_id', count(*) FILTER (WHERE length(product_id) > 50) FROM wh_fact_sales
  UNION ALL SELECT 'length', 'fact_sales', 'salesperson_id', count(*) FILTER (WHERE length(salesperson_id) > 50) FROM wh_fact_sales
  UNION ALL SELECT 'length', 'fact_sales', 'return_status', count(*) FILTER (WHERE length(return_status) > 50) FROM wh_fact_sales
  UNION ALL SELECT 'length', 'customers', 'customer_name', count(*) FILTER (WHERE length(customer_name) > 255) FROM wh_customers
  UNION ALL SELECT 'length', 'customers', 'city', count(*) FILTER (WHERE length(city) > 255) FROM wh_customers
  UNION ALL SELECT 'length', 'customers', 'state', count(*) FILTER (WHERE length(state) > 255) FROM wh_customers
  UNION ALL SELECT 'length', 'customers', 'region', count(*) FILTER (WHERE length(region) > 255) FROM wh_customers
  UNION ALL SELECT 'length', 'products', 'product_name', count(*) FILTER (WHERE length(product_name) > 255) FROM wh_products
  UNION ALL SELECT 'length', 'salespersons', 'salesperson_name', count(*) FILTER (WHERE length(salesperson_name) > 255) FROM wh_salespersons
  UNION ALL SELECT 'length', 'products', 'category', count(*) FILTER (WHERE length(category) > 100) FROM wh_products
  UNION ALL SELECT 'length', 'products', 'sub_category', count(*) FILTER (WHERE length(sub_category) > 100) FROM wh_products
  UNION ALL SELECT 'length', 'locations', 'city', count(*) FILTER (WHERE length(city) > 100) FROM wh_locations
  UNION ALL SELECT 'length', 'locations', 'state', count(*) FILTER (WHERE length(state) > 100) FROM wh_locations
  UNION ALL SELECT 'length', 'locations', 'country', count(*) FILTER (WHERE length(country) > 100) FROM wh_locations
  UNION ALL SELECT 'length', 'locations', 'region', count(*) FILTER (WHERE length(region) > 100) FROM wh_locations
),
not_nulls AS (
  SELECT 'not_null' AS rule, 'customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM wh_customers
  UNION ALL SELECT 'not_null', 'products', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM wh_products
  UNION ALL SELECT 'not_null', 'salespersons', 'salesperson_id', count(*) FILTER (WHERE salesperson_id IS NULL) FROM wh_salespersons
  UNION ALL SELECT 'not_null', 'dates', 'date_id', count(*) FILTER (WHERE date_id IS NULL) FROM wh_dates
  UNION ALL SELECT 'not_null', 'locations', 'location_id', count(*) FILTER (WHERE location_id IS NULL) FROM wh_locations
  UNION ALL SELECT 'not_null', 'fact_sales', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM wh_fact_sales
  UNION ALL SELECT 'not_null', 'fact_sales', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM wh_fact_sales
),
uniques AS (
  SELECT 'unique' AS rule, 'customers' AS table_name, 'customer_id' AS column_name, coalesce(sum(n), 0) AS violations FROM (SELECT count(*) AS n FROM wh_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)
  UNION ALL SELECT 'unique', 'products', 'product_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM wh_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)
  UNION ALL SELECT 'unique', 'salespersons', 'salesperson_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM wh_salespersons WHERE salesperson_id IS NOT NULL GROUP BY salesperson_id HAVING count(*) > 1)
  UNION ALL SELECT 'unique', 'dates', 'date_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM wh_dates WHERE date_id IS NOT NULL GROUP BY date_id HAVING count(*) > 1)
  UNION ALL SELECT 'unique', 'locations', 'location_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM wh_locations WHERE location_id IS NOT NULL GROUP BY location_id HAVING count(*) > 1)
  UNION ALL SELECT 'unique', 'fact_sales', 'order_id,product_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM wh_fact_sales WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id, product_id HAVING count(*) > 1)
  UNION ALL SELECT 'unique', 'locations', 'customer_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM wh_locations WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)
),
refs AS (
  SELECT 'reference' AS rule, 'fact_sales' AS table_name, 'customer_id' AS column_name, count(*) AS violations FROM wh_fact_sales f WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_customers d WHERE d.customer_id = f.customer_id)
  UNION ALL SELECT 'reference', 'fact_sales', 'product_id', count(*) FROM wh_fact_sales f WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_products d WHERE d.product_id = f.product_id)
  UNION ALL SELECT 'reference', 'fact_sales', 'salesperson_id', count(*) FROM wh_fact_sales f WHERE salesperson_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_salespersons d WHERE d.salesperson_id = f.salesperson_id)
  UNION ALL SELECT 'reference', 'fact_sales', 'date_id', count(*) FROM wh_fact_sales f WHERE date_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_dates d WHERE d.date_id = f.date_id)
  UNION ALL SELECT 'reference', 'locations', 'customer_id', count(*) FROM wh_locations l WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_customers d WHERE d.customer_id = l.customer_id)
)
SELECT rule, table_name, column_name, violations::BIGINT AS violations FROM (
  SELECT * FROM lengths UNION ALL SELECT * FROM not_nulls UNION ALL SELECT * FROM uniques UNION ALL SELECT * FROM refs)
"""

PROFILE_COLUMNS_SQL = """
WITH counts AS (
  SELECT 'wh_customers' AS t, (SELECT count(*) FROM wh_customers) AS row_count
  UNION ALL SELECT 'wh_products', (SELECT count(*) FROM wh_products)
  UNION ALL SELECT 'wh_salespersons', (SELECT count(*) FROM wh_salespersons)
  UNION ALL SELECT 'wh_dates', (SELECT count(*) FROM wh_dates)
  UNION ALL SELECT 'wh_locations', (SELECT count(*) FROM wh_locations)
  UNION ALL SELECT 'wh_fact_sales', (SELECT count(*) FROM wh_fact_sales)
),
nulls AS (
  UNPIVOT (SELECT count(*) FILTER (WHERE customer_id IS NULL) AS customer_id, count(*) FILTER (WHERE customer_name IS NULL) AS customer_name,
                  count(*) FILTER (WHERE city IS NULL) AS city, count(*) FILTER (WHERE state IS NULL) AS state,
                  count(*) FILTER (WHERE region IS NULL) AS region, 'wh_customers' AS t FROM wh_customers)
    ON COLUMNS(* EXCLUDE (t)) INTO NAME c VALUE n
  UNION ALL
  UNPIVOT (SELECT count(*) FILTER (WHERE product_id IS NULL) AS product_id, count(*) FILTER (WHERE product_name IS NULL) AS product_name,
                  count(*) FILTER (WHERE category IS NULL) AS category, count(*) FILTER (WHERE sub_category IS NULL) AS sub_category,
                  count(*) FILTER (WHERE unit_price IS NULL) AS unit_price, 'wh_products' AS t FROM wh_products)
    ON COLUMNS(* EXCLUDE (t)) INTO NAME c VALUE n
  UNION ALL
  UNPIVOT (SELECT count(*) FILTER (WHERE salesperson_id IS NULL) AS salesperson_id, count(*) FILTER (WHERE salesperson_name IS NULL) AS salesperson_name,
                  'wh_salespersons' AS t FROM wh_salespersons)
    ON COLUMNS(* EXCLUDE (t)) INTO NAME c VALUE n
  UNION ALL
  UNPIVOT (SELECT count(*) FILTER (WHERE date_id IS NULL) AS date_id, count(*) FILTER (WHERE order_date IS NULL) AS order_date,
                  count(*) FILTER (WHERE delivery_date IS NULL) AS delivery_date, count(*) FILTER (WHERE year IS NULL) AS year,
                  count(*) FILTER (WHERE month IS NULL) AS month, count(*) FILTER (WHERE quarter IS NULL) AS quarter, 'wh_dates' AS t FROM wh_dates)
    ON COLUMNS(* EXCLUDE (t)) INTO NAME c VALUE n
  UNION ALL
  UNPIVOT (SELECT count(*) FILTER (WHERE location_id IS NULL) AS location_id, count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
                  count(*) FILTER (WHERE city IS NULL) AS city, count(*) FILTER (WHERE state IS NULL) AS state,
                  count(*) FILTER (WHERE country IS NULL) AS country, count(*) FILTER (WHERE region IS NULL) AS region, 'wh_locations' AS t FROM wh_locations)
    ON COLUMNS(* EXCLUDE (t)) INTO NAME c VALUE n
  UNION ALL
  UNPIVOT (SELECT count(*) FILTER (WHERE order_id IS NULL) AS order_id, count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
                  count(*) FILTER (WHERE product_id IS NULL) AS product_id, count(*) FILTER (WHERE salesperson_id IS NULL) AS salesperson_id,
                  count(*) FILTER (WHERE date_id IS NULL) AS date_id, count(*) FILTER (WHERE order_quantity IS NULL) AS order_quantity,
                  count(*) FILTER (WHERE total_price IS NULL) AS total_price, count(*) FILTER (WHERE discount IS NULL) AS discount,
                  count(*) FILTER (WHERE return_status IS NULL) AS return_status, 'wh_fact_sales' AS t FROM wh_fact_sales)
    ON COLUMNS(* EXCLUDE (t)) INTO NAME c VALUE n
),
cols AS (
  SELECT table_name AS t, column_name AS c, ordinal_position AS position,
         CASE WHEN data_type = 'VARCHAR' THEN 'string' WHEN data_type = 'INTEGER' THEN 'int'
              ELSE lower(data_type) END AS data_type
  FROM information_schema.columns WHERE table_name LIKE 'wh_%'
)
SELECT cols.t AS table_name, cols.c AS column_name, cols.data_type, cols.position::INTEGER AS position,
       counts.row_count::BIGINT AS row_count, nulls.n::BIGINT AS null_count
FROM cols JOIN counts USING (t) JOIN nulls USING (t, c)
"""

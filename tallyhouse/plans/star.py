"""Building the star schema from staging.

One fact (a sale line keyed on order and product) and four dimensions
(customers, products, salespeople, date pairs), plus a location outrigger
hanging off customers and the published cleaned sales.

Dimension attributes come from each key's latest staging row (newest order
date, then order id, then the remaining columns), so the result is the same
however the input is partitioned. Per-key picks first find each key's newest date,
so that only rows of that date are ranked and shuffled; the date-key lookup is one row per
calendar day and is joined after Spark measures it at runtime.

``build_star`` writes every table, checks keys and references, and only then
publishes all of them together.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.ordering import newest_first
from tallyhouse.operators.columns import conform, retype_columns
from tallyhouse.operators.dedupe import latest_per_key, on_newest_dates, repeated_keys
from tallyhouse.operators.keys import assign_dense_ids, assign_dense_ids_by_bucket
from tallyhouse.plans import cleaning
from tallyhouse.session import work_dir
from tallyhouse.sources import schemas
from tallyhouse.sources.warehouse import Warehouse, publish_tables, write_table

log = logging.getLogger("tallyhouse")

STAGING_COLUMNS = cleaning.STAGING_COLUMNS
FACT_COLUMNS = schemas.columns(schemas.FACT_SALES)
LINE_KEY = ["order_id", "product_id"]

# The member every unknown customer is booked to.
UNKNOWN_MEMBER = ("Unknown", "Unknown Customer")
# Placeholder text for geography nobody recorded.
UNKNOWN_PLACE = "Unknown"


def _latest_rows(staging: DataFrame, key: str) -> DataFrame:
    """The latest staging row of each key."""
    return latest_per_key(on_newest_dates(staging, [key], "order_date"), [key],
                          newest_first(["order_date", "order_id"], STAGING_COLUMNS))


def dim_customers(staging: DataFrame) -> DataFrame:
    """One row per customer from its latest order, plus the unknown member."""
    known = staging.where(~F.col("customer_id").eqNullSafe(UNKNOWN_MEMBER[0]))
    latest = _latest_rows(known, "customer_id").select(*schemas.columns(schemas.DIM_CUSTOMERS))
    spark = staging.sparkSession
    member = spark.createDataFrame([(*UNKNOWN_MEMBER, None, None, None)], schemas.DIM_CUSTOMERS)
    return latest.unionByName(member)


def dim_products(staging: DataFrame) -> DataFrame:
    """One row per product: attributes of its latest order, price of its latest priced order.

    Both picks are maxima over row structs, computed in one partial aggregate over
    the rows of each product's newest dates: a struct compares field by field with null lowest, which is "newest first,
    nulls last".
    """
    order_fields = ["order_date", "order_id", *[c for c in STAGING_COLUMNS if c not in ("order_date", "order_id")]]
    row = F.struct(*[F.col(c) for c in order_fields])
    picked = (
        on_newest_dates(staging, ["product_id"], "order_date", [F.col("unit_price").isNotNull()])
        .groupBy("product_id")
        .agg(
            F.max(row).alias("_latest"),
            F.max(F.when(F.col("unit_price").isNotNull(), row)).alias("_priced"),
        )
    )
    return picked.select(
        "product_id",
        F.col("_latest.product_name").alias("product_name"),
        F.col("_latest.category").alias("category"),
        F.col("_latest.sub_category").alias("sub_category"),
        F.col("_priced.unit_price").cast("decimal(19,4)").alias("unit_price"),
    )


# Text of the placeholder row added for a product id the dimension lacks.
PLACEHOLDER_PRODUCT = ("Unknown Product", "Unknown Category", "Unknown Subcategory")


def add_placeholder_products(products: DataFrame, lines: DataFrame) -> DataFrame:
    """The product dimension plus a placeholder row for every non-null product id of
    ``lines`` it lacks, so every such line finds a product. Null ids are skipped:
    they could never satisfy the key.
    """
    name, category, sub_category = PLACEHOLDER_PRODUCT
    missing = lines.select("product_id").where(F.col("product_id").isNotNull()).distinct().join(
        products.select("product_id").where(F.col("product_id").isNotNull()), "product_id", "left_anti")
    placeholders = missing.select(
        "product_id", F.lit(name).alias("product_name"), F.lit(category).alias("category"),
        F.lit(sub_category).alias("sub_category"), F.lit(None).cast("decimal(19,4)").alias("unit_price"))
    return products.unionByName(placeholders.select(*products.columns))


def dim_salesperson(staging: DataFrame) -> DataFrame:
    """One row per salesperson with the name on the latest order."""
    return _latest_rows(staging, "salesperson_id").select("salesperson_id", "salesperson_name")


def dim_dates(staging: DataFrame) -> DataFrame:
    """One row per distinct (order date, delivery date) pair, numbered densely in date order.

    Distinct order dates are bounded by the calendar, not by the data volume,
    so the pairs are numbered per order date plus a running count of the days
    before it.
    """
    pairs = staging.select("order_date", "delivery_date").distinct()
    numbered = assign_dense_ids_by_bucket(pairs, "order_date", ["order_date", "delivery_date"], "date_id")
    return with_calendar(numbered)


def with_calendar(pairs: DataFrame) -> DataFrame:
    od = F.col("order_date")
    return pairs.select(
        "date_id", "order_date", "delivery_date",
        F.year(od).alias("year"), F.month(od).alias("month"), F.quarter(od).alias("quarter"),
    )


def date_key_by_order_date(dates: DataFrame) -> DataFrame:
    """The smallest date key of each order date (the pair with its earliest delivery)."""
    return dates.where(F.col("order_date").isNotNull()).groupBy("order_date").agg(F.min("date_id").alias("date_id"))


def _loadable(staging: DataFrame) -> DataFrame:
    return staging.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())


def fact_sales(staging: DataFrame, dates: DataFrame, date_key: str = "order_date") -> DataFrame:
    """Sale lines with a date key, unit price dropped.

    ``date_key='order_date'`` resolves the key on the order date alone (the
    smallest key of that day); ``'pair'`` on the row's own (order, delivery)
    pair. Lines without an order or product id are left to ``fact_rejects``.
    """
    lines = _loadable(staging)
    if date_key == "order_date":
        keyed = lines.join(date_key_by_order_date(dates), "order_date")
    elif date_key == "pair":
        keyed = lines.join(dates.select("order_date", "delivery_date", "date_id"), ["order_date", "delivery_date"])
    else:
        raise ValueError(f"unknown date_key {date_key!r}")
    return keyed.select(*FACT_COLUMNS)


def fact_rejects(staging: DataFrame) -> DataFrame:
    """Staging rows the fact cannot hold: order or product id missing."""
    return staging.where(F.col("order_id").isNull() | F.col("product_id").isNull())


def dim_locations(fact: DataFrame, customers: DataFrame, mode: str = "from_customers") -> DataFrame:
    """One location per customer with sales.

    ``mode='from_customers'`` takes city, state and region from the customer
    dimension, with missing geography (no customer row, or a null value) as
    'Unknown'; ``'placeholder'`` gives every customer 'Unknown' everywhere.
    There is no source for the country, so it is always 'Unknown'.
    """
    if mode not in ("from_customers", "placeholder"):
        raise ValueError(f"unknown locations mode {mode!r}")
    buyers = fact.select("customer_id").distinct()
    geo = customers.select("customer_id", "city", "state", "region")
    if mode == "placeholder":
        geo = geo.where(F.lit(False))
    placed = buyers.join(geo, "customer_id", "left").select(
        "customer_id",
        *[F.coalesce(F.col(c), F.lit(UNKNOWN_PLACE)).alias(c) for c in ("city", "state")],
        F.lit(UNKNOWN_PLACE).alias("country"),
        F.coalesce(F.col("region"), F.lit(UNKNOWN_PLACE)).alias("region"),
    )
    return assign_dense_ids(placed, ["customer_id"], "location_id").select(*schemas.columns(schemas.DIM_LOCATIONS))


def cleaned_sales(fact: DataFrame) -> DataFrame:
    """The published sales: fact lines of known customers (exact, case-sensitive match)."""
    return fact.where(~F.col("customer_id").eqNullSafe(UNKNOWN_MEMBER[0]))


def wrong_delivery_dates(staging: DataFrame, dates: DataFrame) -> DataFrame:
    """Fact lines whose order-date key names another pair's delivery date."""
    own = _loadable(staging).select("order_id", "order_date", F.col("delivery_date").alias("own_delivery_date"))
    keyed = own.join(date_key_by_order_date(dates), "order_date").join(
        dates.select("date_id", F.col("delivery_date").alias("keyed_delivery_date")), "date_id"
    )
    return keyed.where(F.col("own_delivery_date") != F.col("keyed_delivery_date")).select(
        "order_id", "own_delivery_date", "keyed_delivery_date"
    )


def date_join_fanout(staging: DataFrame, dates: DataFrame) -> DataFrame:
    """(order_id, product_id) groups that an order-date join to ``dates`` would multiply.

    Pairs per date are counted first, so no row is ever multiplied.
    """
    per_day = dates.groupBy("order_date").agg(F.count(F.lit(1)).alias("_pairs"))
    return (
        staging.select("order_id", "product_id", "order_date")
        .join(per_day, "order_date")
        .groupBy("order_id", "product_id")
        .agg(F.sum("_pairs").cast("bigint").alias("matches"))
        .where(F.col("matches") > 1)
    )


# ---------------------------------------------------------------- the whole load

STAR_TABLES = [
    "dim_customers", "dim_products", "dim_salesperson", "dim_dates",
    "fact_sales", "fact_load_rejects", "dim_locations", "publish_cleaned_sales",
]

PRIMARY_KEYS = {
    "dim_customers": ["customer_id"],
    "dim_products": ["product_id"],
    "dim_salesperson": ["salesperson_id"],
    "dim_dates": ["date_id"],
    "dim_locations": ["location_id"],
    "fact_sales": ["order_id", "product_id"],
    "publish_cleaned_sales": ["order_id"],
}

FOREIGN_KEYS = [
    ("fact_sales", "customer_id", "dim_customers"),
    ("fact_sales", "product_id", "dim_products"),
    ("fact_sales", "salesperson_id", "dim_salesperson"),
    ("fact_sales", "date_id", "dim_dates"),
    ("dim_locations", "customer_id", "dim_customers"),
]


class ConstraintViolation(RuntimeError):
    """A key or reference check failed; nothing was published."""


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, check, violations) for primary keys and fact references, in one job."""
    parts = []
    for name, keys in PRIMARY_KEYS.items():
        t = tables[name]
        null_rows = t.where(F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull())
        parts.append(null_rows.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(name).alias("table_name"), F.lit("null_key").alias("check"), "violations"))
        dup = t.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        parts.append(dup.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations")).select(
            F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("check"), "violations"))
    for child, col, parent in FOREIGN_KEYS:
        parent_key = PRIMARY_KEYS[parent][0]
        refs = tables[parent].select(F.col(parent_key).alias(col))
        orphans = tables[child].where(F.col(col).isNotNull()).join(refs, col, "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(child).alias("table_name"), F.lit(f"reference:{col}").alias("check"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "check", F.col("violations").cast("bigint"))


def require_clean_keys(tables: dict[str, DataFrame]) -> None:
    bad = [r for r in key_violations(tables).collect() if r.violations]
    if bad:
        raise ConstraintViolation("; ".join(f"{r.table_name} {r.check}: {r.violations}" for r in bad))


@dataclass(frozen=True)
class StarConfig:
    """Switches of the load.

    ``duplicates``: see ``cleaning.CleanConfig``. ``date_key``: 'order_date'
    or 'pair' (see ``fact_sales``). ``latest_order_only``: build everything
    from each customer's latest staging row only (one order per customer),
    for comparison with loads that pruned staging that way; off by default.
    ``locations``: 'from_customers' or 'placeholder'.
    """

    duplicates: str = "drop_all"
    date_key: str = "order_date"
    latest_order_only: bool = False
    locations: str = "from_customers"


def star_tables(staging: DataFrame, cfg: StarConfig = StarConfig()) -> dict[str, DataFrame]:
    """Every star table as a lazy DataFrame over ``staging`` (no writes)."""
    if cfg.latest_order_only:
        staging = cleaning.latest_order_per_customer(staging)
    customers = dim_customers(staging)
    dates = dim_dates(staging)
    fact = fact_sales(staging, dates, cfg.date_key)
    return {
        "dim_customers": customers,
        "dim_products": dim_products(staging),
        "dim_salesperson": dim_salesperson(staging),
        "dim_dates": dates,
        "fact_sales": fact,
        "fact_load_rejects": fact_rejects(staging),
        "dim_locations": dim_locations(fact, customers, cfg.locations),
        "publish_cleaned_sales": cleaned_sales(fact),
    }


def build_star(spark: SparkSession, raw_path: str, root: str, cfg: StarConfig = StarConfig()) -> DataFrame:
    """Clean the delivery, write every star table, check keys, publish all at once.

    Staging is written first and every builder reads the written copy, so the
    cleaning runs once and a lost executor never re-runs it. Tables that depend
    on others (fact on dates, locations on fact and customers) read the written
    parents. Publishing is one manifest; a failed check publishes nothing. The
    same input always gives the same tables, so a rerun changes nothing.
    Returns (table_name, row_count).
    """
    wh = Warehouse(spark, root)
    start = wh.current_version()
    run = work_dir(spark, "build_star").rsplit("/", 1)[-1]
    folder = {n: wh.data_folder(n, run) for n in ["staging", *STAR_TABLES]}

    clean = cleaning.run_clean_job(spark, raw_path, f"{root}/staging/run-{run}", cleaning.CleanConfig(cfg.duplicates),
                                   quarantine=False)
    staged = cleaning.latest_order_per_customer(clean.staging) if cfg.latest_order_only else clean.staging

    written: dict[str, DataFrame] = {}

    def put(name: str, df: DataFrame) -> DataFrame:
        write_table(df, folder[name])
        written[name] = spark.read.parquet(folder[name])
        return written[name]

    customers = put("dim_customers", dim_customers(staged))
    put("dim_products", dim_products(staged))
    put("dim_salesperson", dim_salesperson(staged))
    dates = put("dim_dates", dim_dates(staged))
    fact = put("fact_sales", fact_sales(staged, dates, cfg.date_key))
    put("fact_load_rejects", fact_rejects(staged))
    put("dim_locations", dim_locations(fact, customers, cfg.locations))
    put("publish_cleaned_sales", cleaned_sales(fact))

    require_clean_keys(written)
    tables = {n: [folder[n]] for n in STAR_TABLES}
    tables["staging"] = [f"{root}/staging/run-{run}/staging"]
    wh.publish(tables, expected_version=start)
    return row_counts({n: written[n] for n in STAR_TABLES})


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for several tables in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("row_count").cast("bigint"))


# ---------------------------------------------------------------- queries over a data folder


def _staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.staging(spark, data_dir)


def loaded(spark: SparkSession, name: str, df: DataFrame, not_null: Sequence[str] = (),
           unique: Sequence[str] = ()) -> DataFrame:
    """Write and publish ``df`` as table ``name`` with its declared columns and types; returns it as written.

    A null in a ``not_null`` column or a repeated ``unique`` key fails the load,
    and then nothing is published.
    """
    def check(written: dict[str, DataFrame]) -> None:
        if unique and not repeated_keys(written[name].select(*unique), unique).isEmpty():
            raise ConstraintViolation(f"{name}: ({', '.join(unique)}) repeats")

    typed = retype_columns(conform(df, schemas.STAR[name]), {}, not_null)
    return publish_tables(Warehouse(spark, work_dir(spark, name)), {name: typed}, check)[name]


def run_load_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded(spark, "dim_customers", dim_customers(_staging(spark, data_dir)))


def run_load_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded(spark, "dim_products", dim_products(_staging(spark, data_dir)))


def run_load_dim_salesperson(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded(spark, "dim_salesperson", dim_salesperson(_staging(spark, data_dir)))


def run_load_dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded(spark, "dim_dates", dim_dates(_staging(spark, data_dir)))


def run_load_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _staging(spark, data_dir)
    return loaded(spark, "fact_sales", fact_sales(s, dim_dates(s)), LINE_KEY, LINE_KEY)


def run_load_fact_sales_pair_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _staging(spark, data_dir)
    return loaded(spark, "fact_sales", fact_sales(s, dim_dates(s), date_key="pair"), LINE_KEY)


def run_fact_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded(spark, "fact_load_rejects", fact_rejects(_staging(spark, data_dir)))


def run_load_dim_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _staging(spark, data_dir)
    return loaded(spark, "dim_locations", dim_locations(fact_sales(s, dim_dates(s)), dim_customers(s)),
                  unique=["customer_id"])


def run_publish_cleaned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _staging(spark, data_dir)
    return loaded(spark, "publish_cleaned_sales", cleaned_sales(fact_sales(s, dim_dates(s))))


def run_audit_wrong_delivery_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _staging(spark, data_dir)
    return wrong_delivery_dates(s, dim_dates(s))


def run_audit_date_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _staging(spark, data_dir)
    return date_join_fanout(s, dim_dates(s))


def run_build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole load into a new warehouse folder; returns the table sizes."""
    root = work_dir(spark, "star")
    return build_star(spark, f"{data_dir.rstrip('/')}/raw_ecommerce_data.parquet", root)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over ``raw_ecommerce_data``; each starts from the staging CTE.

_LATEST_ORDER = """order_date DESC NULLS LAST, order_id DESC NULLS LAST, customer_id DESC NULLS LAST,
    customer_name DESC NULLS LAST, product_id DESC NULLS LAST, product_name DESC NULLS LAST,
    category DESC NULLS LAST, sub_category DESC NULLS LAST, salesperson_id DESC NULLS LAST,
    salesperson_name DESC NULLS LAST, delivery_date DESC NULLS LAST, order_quantity DESC NULLS LAST,
    unit_price DESC NULLS LAST, total_price DESC NULLS LAST, discount DESC NULLS LAST,
    return_status DESC NULLS LAST, payment_method DESC NULLS LAST, city DESC NULLS LAST,
    state DESC NULLS LAST, region DESC NULLS LAST, loaded_at DESC NULLS LAST"""

_STAR_CTE_SQL = cleaning.STAGING_CTE_SQL + f"""
, d AS (
  SELECT row_number() OVER (ORDER BY order_date, delivery_date)::BIGINT AS date_id,
         order_date, delivery_date, year(order_date)::INTEGER AS year,
         month(order_date)::INTEGER AS month, quarter(order_date)::INTEGER AS quarter
  FROM (SELECT DISTINCT order_date, delivery_date FROM staging)
),
dkey AS (SELECT order_date, min(date_id) AS date_id FROM d GROUP BY order_date),
f AS (
  SELECT s.order_id, s.customer_id, s.product_id, s.salesperson_id, k.date_id, s.order_quantity,
         s.total_price, s.discount, s.return_status
  FROM staging s JOIN dkey k USING (order_date)
  WHERE s.order_id IS NOT NULL AND s.product_id IS NOT NULL
),
k AS (
  SELECT customer_id, customer_name, city, state, region FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_LATEST_ORDER}) AS rn
    FROM staging WHERE customer_id <> 'Unknown') WHERE rn = 1
  UNION ALL SELECT 'Unknown', 'Unknown Customer', NULL, NULL, NULL
)
"""

LOAD_DIM_CUSTOMERS_SQL = _STAR_CTE_SQL + "SELECT * FROM k"

LOAD_DIM_PRODUCTS_SQL = _STAR_CTE_SQL + f"""
, latest AS (
  SELECT product_id, product_name, category, sub_category FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY {_LATEST_ORDER}) AS rn
    FROM staging WHERE product_id IS NOT NULL) WHERE rn = 1
),
priced AS (
  SELECT product_id, unit_price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY {_LATEST_ORDER}) AS rn
    FROM staging WHERE product_id IS NOT NULL AND unit_price IS NOT NULL) WHERE rn = 1
)
SELECT l.product_id, l.product_name, l.category, l.sub_category, p.unit_price::DECIMAL(19,4) AS unit_price
FROM latest l LEFT JOIN priced p USING (product_id)
"""

LOAD_DIM_SALESPERSON_SQL = _STAR_CTE_SQL + f"""
SELECT salesperson_id, salesperson_name FROM (
  SELECT *, row_number() OVER (PARTITION BY salesperson_id ORDER BY {_LATEST_ORDER}) AS rn
  FROM staging WHERE salesperson_id IS NOT NULL) WHERE rn = 1
"""

LOAD_DIM_DATES_SQL = _STAR_CTE_SQL + "SELECT * FROM d"

LOAD_FACT_SALES_SQL = _STAR_CTE_SQL + "SELECT * FROM f"

LOAD_FACT_SALES_PAIR_DATES_SQL = _STAR_CTE_SQL + """
SELECT s.order_id, s.customer_id, s.product_id, s.salesperson_id, d.date_id, s.order_quantity,
       s.total_price, s.discount, s.return_status
FROM staging s JOIN d USING (order_date, delivery_date)
WHERE s.order_id IS NOT NULL AND s.product_id IS NOT NULL
"""

FACT_LOAD_REJECTS_SQL = _STAR_CTE_SQL + "SELECT * FROM staging WHERE order_id IS NULL OR product_id IS NULL"

LOAD_DIM_LOCATIONS_SQL = _STAR_CTE_SQL + """
SELECT row_number() OVER (ORDER BY c.customer_id)::BIGINT AS location_id, c.customer_id,
       coalesce(k.city, 'Unknown') AS city, coalesce(k.state, 'Unknown') AS state,
       'Unknown' AS country, coalesce(k.region, 'Unknown') AS region
FROM (SELECT DISTINCT customer_id FROM f) c LEFT JOIN k USING (customer_id)
"""

PUBLISH_CLEANED_SALES_SQL = _STAR_CTE_SQL + "SELECT * FROM f WHERE customer_id IS DISTINCT FROM 'Unknown'"

AUDIT_WRONG_DELIVERY_DATES_SQL = _STAR_CTE_SQL + """
SELECT f.order_id, s.delivery_date AS own_delivery_date, d.delivery_date AS keyed_delivery_date
FROM f JOIN d USING (date_id) JOIN staging s ON s.order_id = f.order_id
WHERE s.delivery_date <> d.delivery_date
"""

AUDIT_DATE_FANOUT_SQL = _STAR_CTE_SQL + """
SELECT s.order_id, s.product_id, count(*)::BIGINT AS matches
FROM staging s JOIN d ON s.order_date = d.order_date
GROUP BY s.order_id, s.product_id HAVING count(*) > 1
"""

BUILD_STAR_SCHEMA_SQL = _STAR_CTE_SQL + """
SELECT 'dim_customers' AS table_name, count(*)::BIGINT AS row_count FROM k
UNION ALL SELECT 'dim_products', count(DISTINCT product_id) FROM staging
UNION ALL SELECT 'dim_salesperson', count(DISTINCT salesperson_id) FROM staging
UNION ALL SELECT 'dim_dates', count(*) FROM d
UNION ALL SELECT 'fact_sales', count(*) FROM f
UNION ALL SELECT 'fact_load_rejects', count(*) FROM staging WHERE order_id IS NULL OR product_id IS NULL
UNION ALL SELECT 'dim_locations', count(DISTINCT customer_id) FROM f
UNION ALL SELECT 'publish_cleaned_sales', count(*) FROM f WHERE customer_id IS DISTINCT FROM 'Unknown'
"""

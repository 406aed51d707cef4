"""The sale lines as one wide table, filed by year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.session import work_dir
from tallyhouse.sources.tables import load
from tallyhouse.sources.warehouse import write_table

# What each dimension adds to a sale line.
ATTRIBUTES = {
    "dates": ("date_id", ["year", "month"]),
    "salespersons": ("salesperson_id", ["salesperson_name"]),
    "products": ("product_id", ["category", "product_name"]),
    "customers": ("customer_id", ["state", "region", "customer_name"]),
}


def wide_sales(fact: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Every sale line with its dates, names, category and geography; repeats are kept.

    A key with several dimension rows gives the smallest value of each attribute.
    """
    wide = fact
    for name, (key, columns) in ATTRIBUTES.items():
        values = dimensions[name].groupBy(key).agg(*[F.min(c).alias(c) for c in columns])
        wide = wide.join(values, key, "left")
    return wide.select(*fact.columns, "year", "month", "category", "state", "region",
                       "customer_name", "product_name", "salesperson_name")


def publish_by_year(wide: DataFrame, path: str) -> DataFrame:
    """File ``wide`` by year under ``path`` and return it as written; an existing path is refused and stays as it is.

    Lines without a year are filed together. A year is split over as many
    files as its size asks for.
    """
    write_table(wide.hint("rebalance", "year"), path, mode="errorifexists", partition_by=["year"])
    # Declared, since a folder name alone doesn't tell the type of a year.
    return wide.sparkSession.read.schema(T.StructType(wide.schema.fields)).parquet(path)


def lines_by_year(published: DataFrame) -> DataFrame:
    return published.groupBy("year").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_price").cast("double").alias("revenue"))


def run_publish_sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all sale lines; returns lines and revenue of each year filed."""
    wide = wide_sales(load(spark, data_dir, "wh_fact_sales"), {n: load(spark, data_dir, f"wh_{n}") for n in ATTRIBUTES})
    return lines_by_year(publish_by_year(wide, f"{work_dir(spark, 'wide-sales')}/sales"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

WIDE_SALES_SQL = """
SELECT f.*, year, month, category, state, region, customer_name, product_name, salesperson_name
FROM wh_fact_sales f
LEFT JOIN (SELECT date_id, min(year) AS year, min(month) AS month FROM wh_dates GROUP BY 1) USING (date_id)
LEFT JOIN (SELECT product_id, min(category) AS category, min(product_name) AS product_name FROM wh_products GROUP BY 1)
  USING (product_id)
LEFT JOIN (SELECT customer_id, min(state) AS state, min(region) AS region, min(customer_name) AS customer_name
           FROM wh_customers GROUP BY 1) USING (customer_id)
LEFT JOIN (SELECT salesperson_id, min(salesperson_name) AS salesperson_name FROM wh_salespersons GROUP BY 1)
  USING (salesperson_id)
"""

PUBLISH_SALES_BY_YEAR_SQL = f"""
SELECT year, count(*)::BIGINT AS lines, sum(total_price)::DOUBLE AS revenue FROM ({WIDE_SALES_SQL}) GROUP BY 1
"""

"""The addresses each customer has had, with the time each was valid.

The customer dimension holds one address per customer, the latest. This table
keeps all of them, so that a sale can count for the state and region where the
customer lived when it was made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.plans import cleaning, star
from tallyhouse.session import work_dir
from tallyhouse.sources.warehouse import Warehouse, publish_tables

ADDRESS = ["city", "state", "region"]


def customer_address_history(staging: DataFrame) -> DataFrame:
    """One row per unbroken run of order dates on which a customer had the same address.

    ``valid_from`` is the run's first order date, ``valid_to`` the first date of
    the customer's next run (null for the last one), so the periods of a
    customer have no gaps and don't overlap. An address that a customer comes
    back to gets a new row. Rows of the unknown customer and rows without a
    complete address tell nothing and are left out. Of several orders on one day
    the latest row counts, as in the customer dimension.

    Rows are first reduced to one per customer and day, before they are
    shuffled, so a customer with a large share of all orders has no more rows
    than there are days.
    """
    placed = staging.where((F.col("customer_id") != star.UNKNOWN_MEMBER[0])
                           & F.greatest(*[F.col(c).isNull() for c in ADDRESS]).eqNullSafe(False))
    rest = [c for c in cleaning.STAGING_COLUMNS if c not in ("order_date", "order_id", "customer_id")]
    # The largest struct is the newest row with nulls last.
    latest = F.max(F.struct("order_id", *rest))
    address = F.struct(*ADDRESS)
    daily = placed.groupBy("customer_id", "order_date").agg(latest.alias("row")).select(
        "customer_id", "order_date", *[F.col(f"row.{c}").alias(c) for c in ADDRESS])
    by_date = Window.partitionBy("customer_id").orderBy("order_date")
    before = F.lag(address).over(by_date)
    firsts = daily.withColumn("_new", before.isNull() | (before != address)).where("_new")
    return firsts.select("customer_id", *ADDRESS, F.col("order_date").alias("valid_from"),
                         F.lead("order_date").over(by_date).alias("valid_to"))


def sales_at_address(lines: DataFrame, history: DataFrame) -> DataFrame:
    """``lines`` (with ``customer_id`` and ``order_date``) with the address valid on the order date.

    Days before a customer's first known address take that first one. Lines of
    customers without a history have null addresses; no line is multiplied.
    """
    first = F.row_number().over(Window.partitionBy("customer_id").orderBy("valid_from")) == 1
    spans = history.select(F.col("customer_id").alias("_customer"), *ADDRESS,
                           F.when(~first, F.col("valid_from")).alias("_from"), F.col("valid_to").alias("_to"))
    valid = ((F.col("customer_id") == F.col("_customer"))
             & (F.col("_from").isNull() | (F.col("order_date") >= F.col("_from")))
             & (F.col("_to").isNull() | (F.col("order_date") < F.col("_to"))))
    return lines.drop(*ADDRESS).join(spans, valid, "left").drop("_customer", "_from", "_to")


def run_customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the address history and return it as written."""
    wh = Warehouse(spark, work_dir(spark, "address-history"))
    history = customer_address_history(cleaning.staging(spark, data_dir))
    return publish_tables(wh, {"customer_address_history": history})["customer_address_history"]


CUSTOMER_ADDRESS_HISTORY_SQL = cleaning.STAGING_CTE_SQL + f"""
, daily AS (
  SELECT * FROM (
    SELECT customer_id, order_date, (city, state, region) AS address, city, state, region,
           row_number() OVER (PARTITION BY customer_id, order_date ORDER BY {star._LATEST_ORDER}) AS rn
    FROM staging WHERE customer_id <> 'Unknown' AND city IS NOT NULL AND state IS NOT NULL AND region IS NOT NULL)
  WHERE rn = 1
),
changes AS (
  SELECT *, coalesce(address <> lag(address) OVER (PARTITION BY customer_id ORDER BY order_date), true)::INTEGER AS new
  FROM daily
),
runs AS (SELECT *, sum(new) OVER (PARTITION BY customer_id ORDER BY order_date) AS run FROM changes),
spans AS (
  SELECT customer_id, any_value(city) AS city, any_value(state) AS state, any_value(region) AS region,
         min(order_date) AS valid_from FROM runs GROUP BY customer_id, run
)
SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to FROM spans
"""

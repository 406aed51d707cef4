"""What products really earn, and whether discounts pay.

Both reports first add up the fact per product and date or discount, so that no
popular product or day is shuffled line by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.plans.star import add_placeholder_products
from tallyhouse.session import work_dir
from tallyhouse.sources.tables import load
from tallyhouse.sources.warehouse import snapshot


def cost_periods(costs: DataFrame) -> DataFrame:
    """Unit cost of each product from ``valid_from`` to before ``valid_to`` (null: still valid).

    Rows without a cost don't count; of several costs for one day the highest holds.
    """
    known = costs.where(F.col("unit_cost").isNotNull() & F.col("valid_from").isNotNull()) \
        .groupBy("product_id", "valid_from").agg(F.max("unit_cost").alias("unit_cost"))
    following = Window.partitionBy("product_id").orderBy("valid_from")  # a product has few costs
    return known.withColumn("valid_to", F.lead("valid_from").over(following))


def product_profitability(fact: DataFrame, dates: DataFrame, costs: DataFrame) -> DataFrame:
    """Lines, net revenue, cost and profit per product, at the unit cost recorded for the day of sale.

    Returned lines are left out. Lines without a known day, product or cost are
    counted as uncosted and enter no sum.
    """
    net = F.col("total_price") * (1 - F.coalesce("discount", F.lit(0).cast("decimal(5,2)")))
    per_day = fact.where(~F.col("return_status").eqNullSafe("Returned")).groupBy("product_id", "date_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(net).alias("net"), F.sum("order_quantity").alias("units"))
    dated = per_day.join(dates.select("date_id", "order_date"), "date_id", "left")
    c = cost_periods(costs).withColumnRenamed("product_id", "_product")
    valid = (F.col("product_id") == F.col("_product")) & (F.col("order_date") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("order_date") < F.col("valid_to")))
    costed = F.col("unit_cost").isNotNull()
    sums = dated.join(c, valid, "left").groupBy("product_id").agg(
        F.sum("n").alias("lines"), F.sum(F.when(costed, 0).otherwise(F.col("n"))).alias("uncosted_lines"),
        F.sum(F.when(costed, F.col("net"))).cast("double").alias("net_revenue"),
        F.sum(F.col("units") * F.col("unit_cost")).cast("double").alias("cost"))
    profit = F.col("net_revenue") - F.col("cost")
    return sums.withColumn("profit", profit).withColumn(
        "profit_ratio", F.when(F.col("net_revenue") != 0, F.col("profit") / F.col("net_revenue")))


def discount_uplift(fact: DataFrame, cost_ratio: float = 0.70) -> DataFrame:
    """Units and profit per discounted line, against the same products sold at full price.

    One row per discount. Lines whose product is unknown or was never sold at
    full price are counted as unmatched and enter no mean.
    """
    discount = F.coalesce("discount", F.lit(0).cast("decimal(5,2)"))
    price = F.col("total_price").cast("double")
    profit = price * (1 - discount.cast("double")) - cost_ratio * price
    per = fact.groupBy("product_id", discount.alias("discount")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("order_quantity").alias("units"), F.count("order_quantity").alias("n_units"),
        F.sum(profit).alias("profit"), F.count(price).alias("n_profit"))
    full = per.where(F.col("product_id").isNotNull() & (F.col("discount") == 0)).select(
        "product_id", F.lit(True).alias("matched"), (F.col("units") / F.col("n_units")).alias("full_units"),
        (F.col("profit") / F.col("n_profit")).alias("full_profit"))
    lines = per.where("discount != 0").join(full, "product_id", "left")

    def matched(column: str):
        return F.sum(F.when(F.col("matched"), F.col(column)))

    def expected(column: str):
        """Mean over the matched lines of their product's full-price mean."""
        known = F.when(F.col(column).isNotNull(), F.col("n"))
        return F.sum(F.col("n") * F.col(column)) / F.sum(known)

    sums = lines.groupBy("discount").agg(
        F.coalesce(matched("n"), F.lit(0)).alias("matched_lines"),
        F.sum(F.when(F.col("matched"), 0).otherwise(F.col("n"))).alias("unmatched_lines"),
        (matched("units") / F.nullif(matched("n_units"), F.lit(0))).alias("mean_units"),
        expected("full_units").alias("full_price_units"), expected("full_profit").alias("full_price_profit"),
        (matched("profit") / F.nullif(matched("n_profit"), F.lit(0))).alias("_profit"))
    return sums.select(
        "discount", "matched_lines", "unmatched_lines", "mean_units", "full_price_units",
        (F.col("mean_units") / F.nullif("full_price_units", F.lit(0.0)) - 1).alias("unit_uplift"), "full_price_profit",
        (F.col("_profit") - F.col("full_price_profit")).alias("profit_change"))


def run_product_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    costs = spark.read.parquet(f"{data_dir}/product_costs.parquet")
    return product_profitability(load(spark, data_dir, "wh_fact_sales"), load(spark, data_dir, "wh_dates"), costs)


def run_discount_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return discount_uplift(load(spark, data_dir, "wh_fact_sales"))


def run_add_placeholder_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the completed product table and return it as written."""
    full = add_placeholder_products(load(spark, data_dir, "wh_products"), load(spark, data_dir, "wh_fact_sales"))
    return snapshot(full, f"{work_dir(spark, 'placeholder-products')}/wh_products")


# ---------------------------------------------------------------- reference SQL (DuckDB)

PRODUCT_PROFITABILITY_SQL = """
WITH l AS (
  SELECT f.product_id, total_price * (1 - coalesce(discount, 0)) AS net, order_quantity AS q,
         (SELECT max_by(c.unit_cost, (c.valid_from, c.unit_cost)) FROM product_costs c
          WHERE c.product_id = f.product_id AND c.valid_from <= d.order_date AND c.unit_cost IS NOT NULL) AS cost
  FROM wh_fact_sales f LEFT JOIN wh_dates d USING (date_id) WHERE return_status IS DISTINCT FROM 'Returned'
), s AS (
  SELECT product_id, count(*) AS lines, count(*) - count(cost) AS uncosted_lines,
         (sum(net) FILTER (cost IS NOT NULL))::DOUBLE AS net_revenue, sum(q * cost)::DOUBLE AS cost FROM l GROUP BY 1
)
SELECT *, net_revenue - cost AS profit, (net_revenue - cost) / nullif(net_revenue, 0) AS profit_ratio FROM s
"""

DISCOUNT_UPLIFT_SQL = """
WITH l AS (
  SELECT product_id, coalesce(discount, 0) AS discount, order_quantity AS q,
         total_price::DOUBLE * (1 - coalesce(discount, 0)::DOUBLE) - 0.70 * total_price::DOUBLE AS profit
  FROM wh_fact_sales
), f AS (
  SELECT product_id, avg(q) AS fq, avg(profit) AS fp, true AS m FROM l
  WHERE discount = 0 AND product_id IS NOT NULL GROUP BY 1
), s AS (
  SELECT l.discount, count(m) AS matched_lines, count(*) - count(m) AS unmatched_lines, avg(q) FILTER (m) AS mean_units,
         avg(fq) AS full_price_units, avg(fp) AS full_price_profit, avg(profit) FILTER (m) AS p
  FROM l LEFT JOIN f USING (product_id) WHERE l.discount <> 0 GROUP BY 1
)
SELECT discount, matched_lines, unmatched_lines, mean_units, full_price_units,
       mean_units / nullif(full_price_units, 0) - 1 AS unit_uplift, full_price_profit, p - full_price_profit AS profit_change
FROM s
"""

ADD_PLACEHOLDER_PRODUCTS_SQL = """
SELECT product_id, product_name, category, sub_category, unit_price FROM wh_products
UNION ALL
SELECT DISTINCT product_id, 'Unknown Product', 'Unknown Category', 'Unknown Subcategory', NULL::DECIMAL(19,4)
FROM wh_fact_sales f
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_products p WHERE p.product_id = f.product_id)
"""

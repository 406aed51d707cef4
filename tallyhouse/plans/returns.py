"""Customers who return more than their purchases would suggest.

Each line's chance of being returned comes from a model that never saw its
customer: customers are dealt into groups, and the lines of a group are scored
by a model fitted on all other groups. Otherwise a heavy returner's own returns
would make the model expect them.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans import analytics, cleaning
from tallyhouse.session import work_dir
from tallyhouse.sources.warehouse import snapshot

PRIOR_LINES = 20.0  # a product's return rate starts from the mean, which weighs as much as so many lines


def _with_product_counts(lines: DataFrame, groups: int) -> DataFrame:
    """Add the returns ``r<g>`` and lines ``n<g>`` of each line's product in every group ``g``.

    Returns are counted per product and group, so a popular product is a few
    rows by then.
    """
    counts = lines.groupBy("product_id", "group").agg(F.sum("label").alias("r"), F.count(F.lit(1)).alias("n"))
    per = counts.groupBy("product_id").agg(*[
        F.sum(F.when(F.col("group") == g, F.col(c))).alias(f"{c}{g}") for g in range(groups) for c in ("r", "n")])
    return lines.join(per, "product_id", "left").drop("product_id")


def _product_rate(mean: float, held_out: int, groups: int) -> Column:
    """The return rate of a line's product outside the line's own group and the group held out."""
    other = lambda c: reduce(operator.add, [
        F.when(F.col("group") != g, F.coalesce(f"{c}{g}", F.lit(0))).otherwise(0) for g in range(groups) if g != held_out], F.lit(0))
    return (other("r") + mean * PRIOR_LINES) / (other("n") + PRIOR_LINES)


def expected_returns(staging: DataFrame, groups: int = 3, max_iter: int = 20) -> DataFrame:
    """Every line's ``customer_id``, ``label`` (1: returned) and ``probability`` of a return.

    The model is a logistic regression on discount, price, line total, quantity,
    payment method, category and the product's return rate among other customers.
    """
    spark = staging.sparkSession
    lines = analytics.return_features(staging).withColumn(
        "group", F.pmod(F.xxhash64("customer_id"), F.lit(groups)).cast("int"))
    folder = work_dir(spark, "returns")
    lines = snapshot(lines.select(
        "customer_id", "product_id", "group", F.coalesce("label", F.lit(0.0)).alias("label"), "discount", "unit_price",
        "total_price", "order_quantity", "payment_method", "category"), f"{folder}/lines")
    # Every model is fitted and applied in several passes; none of them has to look up the products again.
    lines = snapshot(_with_product_counts(lines, groups), f"{folder}/counted")
    scored = []
    for g in range(groups):
        others = lines.where(F.col("group") != g)
        mean, classes = others.agg(F.avg("label"), F.count_distinct("label")).first()
        if classes != 2:
            # Nothing to tell apart: every line is as likely as the mean of the others.
            scored.append(lines.where(F.col("group") == g).select("customer_id", "label", F.lit(mean or 0.0).alias("probability")))
            continue
        model = Pipeline(stages=[
            StringIndexer(inputCols=["payment_method", "category"], outputCols=["method_at", "category_at"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["method_at", "category_at"], outputCols=["method", "kind"], handleInvalid="keep"),
            VectorAssembler(inputCols=["discount", "unit_price", "total_price", "order_quantity", "product_rate", "method", "kind"],
                            outputCol="features", handleInvalid="keep"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.01),
        ]).fit(others.withColumn("product_rate", _product_rate(mean, g, groups)))
        own = lines.where(F.col("group") == g).withColumn("product_rate", _product_rate(mean, g, groups))
        scored.append(model.transform(own).select(
            "customer_id", "label", vector_to_array("probability")[1].alias("probability")))
    return reduce(DataFrame.unionByName, scored)


def return_risk_by_customer(scored: DataFrame) -> DataFrame:
    """Actual against expected returns per customer, the unknown one excepted.

    A customer is flagged when the excess is above 2 returns and above three
    standard deviations of a count with the expected mean.
    """
    per = scored.where(F.col("customer_id") != cleaning.UNKNOWN_CUSTOMER).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("label").cast("bigint").alias("actual_returns"),
        F.sum("probability").alias("expected_returns"))
    excess = F.col("excess_returns")
    return per.withColumn("excess_returns", F.col("actual_returns") - F.col("expected_returns")).withColumn(
        "flagged", (excess > 2) & (excess > 3 * F.sqrt("expected_returns")))


def run_return_risk_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return return_risk_by_customer(expected_returns(cleaning.staging(spark, data_dir)))

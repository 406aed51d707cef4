"""Headline figures for every choice of the dashboard's filters, without its sale lines.

Sums can be added up from year, category, state and region, but orders can't: an
order with lines in two categories counts once in each and once in both
together. The summary therefore keeps, beside the sums, how many orders have
their lines in exactly the same places. That number of groups depends on how many
years, categories, states and regions there are and soon stops growing with
the number of orders, and it answers any choice exactly.
"""

from __future__ import annotations

import uuid
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import measures as M
from tallyhouse.plans import reports
from tallyhouse.session import work_dir
from tallyhouse.sources.tables import load
from tallyhouse.sources.warehouse import Warehouse, snapshot

FILTERS = {"year": "int", "category": "string", "state": "string", "region": "string"}
MEASURES = ["revenue", "net_revenue", "profit", "orders", "aov", "discount_pct"]


def sales_sums(lines: DataFrame) -> DataFrame:
    """Exact revenue, net revenue and discount per year, category, state and region."""
    return lines.groupBy(*FILTERS).agg(
        M.revenue_sum().alias("revenue_d"), M.net_revenue_sum().alias("net_d"), M.discount_sum().alias("discount_d"))


def order_places(lines: DataFrame) -> DataFrame:
    """How many ``orders`` have their lines in exactly the same ``places`` (year, category, state and region)."""
    places = lines.where("order_id is not null").groupBy("order_id").agg(
        F.sort_array(F.collect_set(F.struct(*FILTERS))).alias("places"))
    return places.groupBy("places").agg(F.count(F.lit(1)).alias("orders"))


def _measures(sums: DataFrame, orders: DataFrame, keys: list[str], wanted: list[str], cfg: M.MeasureConfig) -> DataFrame:
    """``wanted`` measures per ``keys`` from partial sums and order counts; a null key is a value like any other."""
    parts = sums.unionByName(orders, allowMissingColumns=True)
    total = parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("revenue_d", "net_d", "discount_d")],
                                     F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"))
    finished = M.finish(cfg)
    return total.select(*keys, *[finished[m].alias(m) for m in wanted])


def _groupings(place: Column) -> Column:
    """The place under each subset of the filters, with the filters outside the subset null."""
    subsets = [s for n in range(len(FILTERS) + 1) for s in combinations(FILTERS, n)]
    return F.array(*[F.struct(F.lit(",".join(s)).alias("grouped_by"), *[
        (place[c] if c in s else F.lit(None)).cast(t).alias(c) for c, t in FILTERS.items()]) for s in subsets])


def headline_figures(sums: DataFrame, orders: DataFrame, cfg: M.MeasureConfig = M.DEFAULT) -> DataFrame:
    """All measures for each subset of the filters and each combination of values in it."""
    by_sums = sums.select(F.explode(_groupings(F.struct(*FILTERS))).alias("g"), "revenue_d", "net_d", "discount_d")
    by_orders = orders.select(F.explode(F.array_distinct(F.flatten(F.transform("places", _groupings)))).alias("g"), "orders")
    keys = ["grouped_by", *FILTERS]
    return _measures(by_sums.select("g.*", "revenue_d", "net_d", "discount_d"), by_orders.select("g.*", "orders"),
                     keys, MEASURES, cfg)


def filtered_cards(sums: DataFrame, orders: DataFrame, s: reports.Slice, cfg: M.MeasureConfig = M.DEFAULT) -> DataFrame:
    """The four headline cards for any choice of filters, several values each, from the summary alone."""
    def chosen(place) -> Column:
        match = F.lit(True)
        for column, values in zip(FILTERS, (s.years, s.categories, s.states, s.regions), strict=True):
            if values:
                match &= place[column].isin(values)
        return match

    return _measures(sums.where(chosen({c: F.col(c) for c in FILTERS})).drop(*FILTERS),
                     orders.where(F.exists("places", chosen)).select("orders"), [], reports.KPI_CARDS, cfg)


def publish_summary(wh: Warehouse, lines: DataFrame, cfg: M.MeasureConfig = M.DEFAULT) -> DataFrame:
    """Write and publish ``sales_sums``, ``order_places`` and ``headline_figures``; returns the last one.

    ``lines`` are sale lines with the filters' columns.
    """
    start, run = wh.current_version(), uuid.uuid4().hex
    lines = M.counted_lines(lines, cfg).select("order_id", "total_price", "discount", *FILTERS)
    lines = snapshot(lines, f"{work_dir(wh.spark, 'summary')}/lines")
    folders = {name: wh.data_folder(name, run) for name in ("sales_sums", "order_places", "headline_figures")}
    sums = snapshot(sales_sums(lines), folders["sales_sums"])
    orders = snapshot(order_places(lines), folders["order_places"])
    figures = snapshot(headline_figures(sums, orders, cfg), folders["headline_figures"])
    wh.publish({name: [folder] for name, folder in folders.items()}, expected_version=start)
    return figures


def run_dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the summary of all sale lines."""
    lines = reports.sliced_sales(*[load(spark, data_dir, f"wh_{n}") for n in ("fact_sales", "dates", "products", "customers")])
    return publish_summary(Warehouse(spark, f"{work_dir(spark, 'summary')}/published"), lines)


# ---------------------------------------------------------------- reference SQL (DuckDB)

DASHBOARD_SUMMARY_SQL = """
WITH l AS (
  SELECT order_id, total_price AS price, coalesce(discount, 0) AS disc, year, category, state, region
  FROM wh_fact_sales
  LEFT JOIN (SELECT date_id, min(year) AS year FROM wh_dates GROUP BY 1) USING (date_id)
  LEFT JOIN (SELECT product_id, min(category) AS category FROM wh_products GROUP BY 1) USING (product_id)
  LEFT JOIN (SELECT customer_id, min(state) AS state, min(region) AS region FROM wh_customers GROUP BY 1) USING (customer_id)
), g AS (
  SELECT concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
                   CASE WHEN grouping(state) = 0 THEN 'state' END, CASE WHEN grouping(region) = 0 THEN 'region' END) AS grouped_by,
         year, category, state, region, coalesce(sum(price), 0) AS revenue, coalesce(sum(price * (1 - disc)), 0) AS net,
         coalesce(sum(price * disc), 0) AS given, count(DISTINCT order_id) AS orders
  FROM l GROUP BY CUBE (year, category, state, region)
)
SELECT grouped_by, year, category, state, region, revenue::DOUBLE AS revenue, net::DOUBLE AS net_revenue,
       (net - 0.70 * revenue)::DOUBLE AS profit, orders::BIGINT AS orders, net::DOUBLE / nullif(orders, 0) AS aov,
       (given * 100)::DOUBLE / nullif(revenue::DOUBLE, 0) AS discount_pct
FROM g
"""

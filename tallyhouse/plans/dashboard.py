"""Rebuilding all tables behind the dashboard in one run.

The sale lines of the chosen slice meet their dates, products and customers once
and are written; every visual's table is computed from that copy. All tables are
published together, so the five pages always show one state of the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import measures as M
from tallyhouse.plans import reports
from tallyhouse.session import work_dir
from tallyhouse.sources.tables import load
from tallyhouse.sources.warehouse import Warehouse, publish_tables, snapshot

PAGES = {
    "home": ["net_revenue_by_salesperson", "revenue_vs_profit", "sales_kpi_table", "profit_comparison"],
    "sales_analysis": ["monthly_trend", "category_revenue_by_year", "yearly_profit_discount_impact", "kpi_cards"],
    "customers": ["customer_revenue_orders", "customer_category_analysis", "top_bottom_customers"],
    "profits_discounts": ["discount_vs_profit", "yearly_discount_pct", "discounted_vs_full_price"],
    "salesperson_performance": ["salesperson_performance", "revenue_profit_ratio", "profit_leaderboard"],
}


def dashboard_tables(lines: DataFrame, customers: DataFrame, salespersons: DataFrame,
                     cfg: M.MeasureConfig = M.DEFAULT) -> dict[str, DataFrame]:
    """Every visual's table from ``lines``, which carry their year, month and category.

    ``customers`` and ``salespersons`` only name the rows of finished reports.
    """
    by_year = lines.groupBy("year").agg(M.revenue_sum().alias("r"), M.discount_sum().alias("d"))
    by_category = lines.groupBy("year", "category").agg(M.revenue_sum().alias("r"), M.net_revenue_sum().alias("n"))
    return {
        "net_revenue_by_salesperson": reports.net_revenue_by_salesperson(lines, salespersons),
        "revenue_vs_profit": reports.revenue_vs_profit(lines, cfg),
        "sales_kpi_table": reports.sales_kpi_table(lines, salespersons, cfg),
        "profit_comparison": reports.profit_comparison(lines, salespersons, cfg),
        "monthly_trend": reports.measures_by(lines, ["year", "month"], ["revenue", "net_revenue", "orders", "profit"], cfg),
        "category_revenue_by_year": reports.category_years(by_category),
        "yearly_profit_discount_impact": reports.discount_impact(by_year, cfg),
        "kpi_cards": reports.kpi_cards(lines, cfg),
        "customer_revenue_orders": reports.customer_revenue_orders(lines, customers),
        "customer_category_analysis": reports.measures_by(lines, ["customer_id", "category"], ["net_revenue", "orders"]),
        "top_bottom_customers": reports.top_bottom_customers(lines, customers),
        "discount_vs_profit": reports.discount_vs_profit(lines, cfg),
        "yearly_discount_pct": reports.discount_years(by_year),
        "discounted_vs_full_price": reports.discounted_vs_full_price(lines, cfg),
        "salesperson_performance": reports.salesperson_performance(lines, salespersons, cfg),
        "revenue_profit_ratio": reports.revenue_profit_ratio(lines, salespersons, cfg),
        "profit_leaderboard": reports.profit_leaderboard(lines, salespersons, cfg=cfg),
    }


def refresh_dashboard(wh: Warehouse, tables: dict[str, DataFrame], s: reports.Slice = reports.Slice(),
                      cfg: M.MeasureConfig = M.DEFAULT) -> DataFrame:
    """Write and publish all tables of the dashboard into ``wh``; returns page, table name and row count.

    ``tables`` holds the warehouse's tables by name. A run that stops early
    publishes nothing, and the same input always gives the same tables.
    """
    spark = wh.spark
    sliced = reports.sliced_sales(*[tables[f"wh_{n}"] for n in ("fact_sales", "dates", "products", "customers")], s)
    lines = snapshot(M.counted_lines(sliced, cfg), f"{work_dir(spark, 'dashboard')}/lines")
    written = publish_tables(wh, dashboard_tables(lines, tables["wh_customers"], tables["wh_salespersons"], cfg))
    rows = [(page, name, written[name].count()) for page, names in PAGES.items() for name in names]
    return spark.createDataFrame(rows, "page string, table_name string, row_count bigint")


def run_refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard over all sale lines."""
    names = ["wh_fact_sales", "wh_dates", "wh_products", "wh_customers", "wh_salespersons"]
    return refresh_dashboard(Warehouse(spark, f"{work_dir(spark, 'dashboard')}/published"),
                             {name: load(spark, data_dir, name) for name in names})


REFRESH_DASHBOARD_SQL = " UNION ALL ".join(
    f"SELECT '{page}' AS page, '{name}' AS table_name, count(*)::BIGINT AS row_count "
    f"FROM ({getattr(reports, name.upper() + '_SQL')})" for page, names in PAGES.items() for name in names)

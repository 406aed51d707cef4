"""Dashboard reports compared with reference SQL, plus measure edge cases."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tallyhouse.plans import reports as R
from tallyhouse.plans.cleaning import PAYMENT_METHOD_MIX_SQL
from tallyhouse.sources import schemas
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    (R.run_net_revenue_by_salesperson, R.NET_REVENUE_BY_SALESPERSON_SQL),
    (R.run_revenue_vs_profit, R.REVENUE_VS_PROFIT_SQL),
    (R.run_sales_kpi_table, R.SALES_KPI_TABLE_SQL),
    (R.run_profit_comparison, R.PROFIT_COMPARISON_SQL),
    (R.run_monthly_trend, R.MONTHLY_TREND_SQL),
    (R.run_category_revenue_by_year, R.CATEGORY_REVENUE_BY_YEAR_SQL),
    (R.run_yearly_profit_discount_impact, R.YEARLY_PROFIT_DISCOUNT_IMPACT_SQL),
    (R.run_kpi_cards, R.KPI_CARDS_SQL),
    (R.run_customer_revenue_orders, R.CUSTOMER_REVENUE_ORDERS_SQL),
    (R.run_customer_category_analysis, R.CUSTOMER_CATEGORY_ANALYSIS_SQL),
    (R.run_top_bottom_customers, R.TOP_BOTTOM_CUSTOMERS_SQL),
    (R.run_discount_vs_profit, R.DISCOUNT_VS_PROFIT_SQL),
    (R.run_yearly_discount_pct, R.YEARLY_DISCOUNT_PCT_SQL),
    (R.run_discounted_vs_full_price, R.DISCOUNTED_VS_FULL_PRICE_SQL),
    (R.run_salesperson_performance, R.SALESPERSON_PERFORMANCE_SQL),
    (R.run_revenue_profit_ratio, R.REVENUE_PROFIT_RATIO_SQL),
    (R.run_profit_leaderboard, R.PROFIT_LEADERBOARD_SQL),
    (R.run_net_revenue_by_state_region, R.NET_REVENUE_BY_STATE_REGION_SQL),
    (R.run_sliced_sales, R.SLICED_SALES_SQL),
    (R.run_kpi_cards_filtered, R.KPI_CARDS_FILTERED_SQL),
    (R.run_return_rate_by_category, R.RETURN_RATE_BY_CATEGORY_SQL),
    (R.run_payment_method_mix, PAYMENT_METHOD_MIX_SQL),
    (R.run_salesperson_monthly_rank, R.SALESPERSON_MONTHLY_RANK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_payment_methods_gather_no_order_ids(spark):
    plan = R.payment_method_mix(spark.createDataFrame([], schemas.STAGING))._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert exchanges and not any("order_id" in line for line in exchanges)


@pytest.fixture(scope="module")
def tiny(spark):
    """Four lines over two multi-line orders (made up for the test)."""
    fact = spark.createDataFrame([
        ("O1", "C1", "P1", "S1", 1, 1, Decimal("20.00"), Decimal("0.10"), "Not Returned"),
        ("O1", "C1", "P2", "S1", 1, 1, Decimal("12.00"), None, "Not Returned"),
        ("O2", "Unknown", "P1", "S2", 2, 1, Decimal("20.00"), Decimal("0.00"), "Returned"),
        ("O3", "C2", "P2", "S2", 3, 1, Decimal("12.00"), Decimal("0.25"), "Not Returned"),
    ], schemas.FACT_SALES)
    dates = spark.createDataFrame([(1, None, None, 2022, 1, 1), (2, None, None, 2023, 1, 1)], schemas.DIM_DATES)
    products = spark.createDataFrame([("P1", "a", "TOYS", "x", None), ("P2", "b", None, "y", None),
                                      ("P2", "b", "BOOKS", "y", None)], schemas.DIM_PRODUCTS)
    customers = spark.createDataFrame([("C1", "Ann", "c", "S", "NORTH"), ("C2", "Bo", "c", "T", None)],
                                      schemas.DIM_CUSTOMERS)
    return fact, dates, products, customers


def test_cards_count_orders_not_lines(tiny):
    fact = tiny[0]
    row = R.kpi_cards(fact).first()
    assert row.revenue == 64.0 and row.orders == 3
    assert row.aov == pytest.approx(59.0 / 3)
    assert row.discount_pct == pytest.approx(100 * 5.0 / 64.0)


def test_slice_filters_and_empty_slice(tiny):
    fact, dates, products, customers = tiny
    clear = R.sliced_sales(fact, dates, products, customers)
    assert clear.count() == 4
    got = R.sliced_sales(fact, dates, products, customers, R.Slice(years=[2022], categories=["BOOKS"]))
    assert [(r.order_id, r.product_id, r.category) for r in got.collect()] == [("O1", "P2", "BOOKS")]
    nothing = R.kpi_cards_filtered(fact, dates, products, customers, R.Slice(regions=["WEST"])).first()
    assert (nothing.revenue, nothing.orders, nothing.aov, nothing.discount_pct) == (0.0, 0, None, None)


def test_year_change_skips_gap_years(tiny):
    fact, dates, *_ = tiny
    rows = {r.year: r for r in R.yearly_discount_pct(fact, dates).collect()}
    assert rows[2022].change_pct_points is None
    assert rows[2023].change_pct_points == pytest.approx(0.0 - 100 * 2.0 / 32.0)
    assert rows[None].change_pct_points is None


def test_delivery_time_quantiles_within_one_percent_rank(spark, odd):
    from pyspark.sql import functions as F

    from tallyhouse.plans.cleaning import staging

    s = staging(spark, odd)
    got = {(r.region, r.year, r.month): r for r in R.delivery_time_by_region(s).collect()}
    days = {}
    for r in s.select("region", F.year("order_date").alias("y"), F.month("order_date").alias("m"),
                      F.datediff("delivery_date", "order_date").alias("d")).collect():
        days.setdefault((r.region, r.y, r.m), []).append(r.d)
    assert got.keys() == days.keys()
    for k, values in days.items():
        values.sort()
        n = len(values)
        assert got[k].lines == n and got[k].mean_days == pytest.approx(sum(values) / n)
        for p, field in ((0.5, "median_days"), (0.9, "p90_days")):
            v = getattr(got[k], field)
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            target = max(0, -(-int(p * n * 1000) // 1000) - 1)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_additive_measures_sum_to_the_total(spark, odd):
    from pyspark.sql import functions as F

    fact, people = (R.load(spark, odd, n) for n in ("wh_fact_sales", "wh_salespersons"))
    rows = R.sales_kpi_table(fact, people).collect()
    total = next(r for r in rows if r.is_total)
    parts = [r for r in rows if not r.is_total]
    for m in ("revenue", "net_revenue", "profit"):
        assert sum(getattr(r, m) for r in parts) == pytest.approx(getattr(total, m), rel=1e-9)
    # Orders are not additive: an order may span salespeople, so parts can only add up to more.
    assert sum(r.orders for r in parts) >= total.orders == fact.select(F.count_distinct("order_id")).first()[0]

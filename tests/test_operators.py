"""Generic operators: table shape, placeholders, order independence and plan checks."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import columns as C
from tallyhouse.plans import audits, cleaning, reports, star
from tallyhouse.sources import schemas
from tests.compare import spark_rows


def test_conform_orders_casts_and_fills(spark):
    df = spark.createDataFrame([("7", "x", 1)], "DATE_ID string, extra string, year int")
    out = C.conform(df, schemas.DIM_DATES)
    assert out.columns == schemas.columns(schemas.DIM_DATES)
    assert out.schema == schemas.DIM_DATES
    assert out.first().date_id == 7 and out.first().order_date is None


def test_retype_fails_on_null_in_required_column(spark):
    df = spark.createDataFrame([("1",), (None,)], "k string")
    with pytest.raises(Exception, match="null in required column k"):
        C.retype_columns(df, {"k": "int"}, not_null=["k"]).collect()
    assert C.retype_columns(df.where("k is not null"), {"k": "int"}, not_null=["k"]).first().k == 1


def test_add_drop_and_append(spark):
    base = spark.createDataFrame([("a", 1)], "k string, v int")
    wider = C.add_columns(base, {"price": "decimal(19,4)"})
    assert wider.schema["price"].dataType.simpleString() == "decimal(19,4)"
    assert C.drop_columns(wider, ["price"]).columns == ["k", "v"]
    more = C.append_rows(base, spark.createDataFrame([("b",)], "k string"))
    assert sorted(map(tuple, more.collect()), key=str) == [("a", 1), ("b", None)]


def test_placeholders_for_unseen_products(spark):
    dim = spark.createDataFrame([("P1", "a", "TOYS", "x", Decimal("1.0000"))], schemas.DIM_PRODUCTS)
    lines = spark.createDataFrame([("P1",), ("P2",), ("P2",), (None,)], "product_id string")
    out = {r.product_id: r for r in star.add_placeholder_products(dim, lines).collect()}
    assert set(out) == {"P1", "P2"}
    assert (out["P2"].product_name, out["P2"].category, out["P2"].sub_category) == star.PLACEHOLDER_PRODUCT
    again = star.add_placeholder_products(star.add_placeholder_products(dim, lines), lines)
    assert again.count() == 2


def test_cleaning_ignores_input_order_and_partitioning(spark, odd):
    raw = cleaning.raw_sales(spark, odd)
    shuffled = raw.repartition(11, F.rand(5)).sortWithinPartitions(F.rand(9))
    for cfg in (cleaning.CleanConfig(), cleaning.CleanConfig(duplicates="keep_first")):
        assert spark_rows(cleaning.clean_sales(shuffled, cfg)) == spark_rows(cleaning.clean_sales(raw, cfg))
    assert spark_rows(star.dim_customers(cleaning.clean_sales(shuffled))) == \
        spark_rows(star.dim_customers(cleaning.clean_sales(raw)))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    cleaning.run_staging_latest_order_only, star.run_load_fact_sales, star.run_load_dim_products,
    audits.run_audit_orphans, reports.run_sales_kpi_table, reports.run_sliced_sales,
    reports.run_net_revenue_by_state_region, reports.run_top_bottom_customers,
], ids=lambda f: f.__name__)
def test_plans_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_dedupe_reduces_on_the_map_side(spark, sf001):
    plan = _plan(cleaning.staging(spark, sf001))
    assert "partial_count" in plan


def _all_queries():
    from tallyhouse.plans import analytics, incremental

    skip = {"run_return_risk_model", "run_customer_identity_clusters", "run_build_star_schema",
            "run_incremental_warehouse_load", "run_restartable_fact_load", "run_clean_raw_sales",
            "run_clean_raw_sales_keep_first", "run_quarantine_raw_rows", "run_clean_job"}
    for module in (cleaning, star, audits, reports, incremental, analytics):
        for name in sorted(dir(module)):
            if name.startswith("run_") and name not in skip:
                yield getattr(module, name)


@pytest.mark.parametrize("job", list(_all_queries()), ids=lambda f: f"{f.__module__.rsplit('.', 1)[-1]}.{f.__name__}")
def test_no_pairs_and_no_python_in_plans(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "FlatMapGroupsInPandas"):
        assert bad not in plan, bad

"""Merging a delivery into the warehouse: reference SQL, idempotence and restarts."""

from __future__ import annotations

import os

import pytest

from tallyhouse.plans import incremental as I
from tallyhouse.sources.warehouse import Warehouse, bootstrap
from tests.compare import assert_same, spark_rows
from tests.conftest import duck

CASES = [
    (I.run_merge_customers_into_warehouse, I.MERGE_CUSTOMERS_INTO_WAREHOUSE_SQL),
    (I.run_merge_products_into_warehouse, I.MERGE_PRODUCTS_INTO_WAREHOUSE_SQL),
    (I.run_merge_salespersons_into_warehouse, I.MERGE_SALESPERSONS_INTO_WAREHOUSE_SQL),
    (I.run_merge_dates_into_warehouse, I.MERGE_DATES_INTO_WAREHOUSE_SQL),
    (I.run_merge_fact_into_warehouse, I.MERGE_FACT_INTO_WAREHOUSE_SQL),
    (I.run_merge_locations_into_warehouse, I.MERGE_LOCATIONS_INTO_WAREHOUSE_SQL),
    (I.run_incremental_warehouse_load, I.INCREMENTAL_WAREHOUSE_LOAD_SQL),
    (I.run_restartable_fact_load, I.RESTARTABLE_FACT_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def _fresh(spark, scratch, name, data_dir) -> Warehouse:
    return bootstrap(spark, os.path.join(scratch, name), data_dir, I.WAREHOUSE_TABLES)


def test_second_load_adds_nothing(spark, scratch, sf0001):
    wh = _fresh(spark, scratch, "wh_twice", sf0001)
    raw = f"{sf0001}/raw_ecommerce_data.parquet"
    first = {r.table_name: r.rows_added for r in I.load_delivery(spark, raw, wh, "day-1").counts.collect()}
    assert first["wh_fact_sales"] > 0
    second = {r.table_name: r.rows_added for r in I.load_delivery(spark, raw, wh, "day-2").counts.collect()}
    assert all(v == 0 for v in second.values()), second


def test_stop_and_restart_give_the_clean_result(spark, scratch, sf0001):
    raw = f"{sf0001}/raw_ecommerce_data.parquet"
    clean = _fresh(spark, scratch, "wh_clean", sf0001)
    want = spark_rows(I.restartable_fact_load(spark, raw, clean, "run"))

    wh = _fresh(spark, scratch, "wh_stops", sf0001)
    before = spark_rows(wh.table("wh_fact_sales"))
    for stop in (1, 3, 4):
        with pytest.raises(I.Stopped):
            I.restartable_fact_load(spark, raw, wh, "run", stop_after=stop)
        # Readers still see the old fact until the final commit.
        assert spark_rows(wh.table("wh_fact_sales")) == before
    # A stop in the middle of a write leaves a folder without its success marker.
    unfinished = I.unfinished_run("run", wh.current_version(), 4, spark.read.parquet(raw))
    half = wh.data_folder("wh_fact_sales", unfinished, "batch-0003")
    os.makedirs(half, exist_ok=True)
    with open(os.path.join(half, "part-garbage.parquet"), "wb") as fh:
        fh.write(b"not parquet")
    got = spark_rows(I.restartable_fact_load(spark, raw, wh, "run"))
    assert got == want
    # Restarting a published run changes nothing.
    assert spark_rows(I.restartable_fact_load(spark, raw, wh, "run")) == want


def test_full_load_publishes_all_tables_or_none(spark, scratch, sf0001):
    raw = f"{sf0001}/raw_ecommerce_data.parquet"
    wh = _fresh(spark, scratch, "wh_atomic", sf0001)
    v0 = wh.current_version()
    with pytest.raises(I.Stopped):
        I.load_delivery(spark, raw, wh, "night", stop_after=6)
    assert wh.current_version() == v0
    res = I.load_delivery(spark, raw, wh, "night")
    assert res.version == v0 + 1
    added = {r.table_name: r.rows_added for r in res.counts.collect()}
    assert added["wh_customers"] > 0 and added["wh_fact_sales"] > 0


def test_restart_after_another_run_repeats_nothing(spark, scratch, sf0001):
    raw = f"{sf0001}/raw_ecommerce_data.parquet"
    wh = _fresh(spark, scratch, "wh_overtaken", sf0001)
    with pytest.raises(I.Stopped):
        I.load_delivery(spark, raw, wh, "a", stop_after=8)
    I.load_delivery(spark, raw, wh, "b")
    want = {n: spark_rows(wh.table(n)) for n in ("wh_fact_sales", "wh_dates")}
    # The stopped run starts from the new version, and with another batch count.
    I.load_delivery(spark, raw, wh, "a", fact_batches=2)
    assert {n: spark_rows(wh.table(n)) for n in want} == want

"""Cleaning the raw delivery, compared with reference SQL on the sample and odd tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tallyhouse.plans import cleaning as C
from tallyhouse.sources import schemas
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    (C.run_clean_raw_sales, C.CLEAN_RAW_SALES_SQL),
    (C.run_clean_raw_sales_keep_first, C.CLEAN_RAW_SALES_KEEP_FIRST_SQL),
    (C.run_staging_latest_order_only, C.STAGING_LATEST_ORDER_ONLY_SQL),
    (C.run_quarantine_raw_rows, C.QUARANTINE_RAW_ROWS_SQL),
    (C.run_validate_raw_orders, C.VALIDATE_RAW_ORDERS_SQL),
    (C.run_raw_duplicate_order_ids, C.RAW_DUPLICATE_ORDER_IDS_SQL),
    (C.run_raw_null_counts, C.RAW_NULL_COUNTS_SQL),
    (C.run_raw_row_loss, C.RAW_ROW_LOSS_SQL),
    (C.run_preview_raw_orders, C.PREVIEW_RAW_ORDERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def _row(order_id, customer_id, product_id, od, dd, price, total, discount, loaded="2024-01-01 00:00:00"):
    return (
        order_id, customer_id, "name", product_id, "prod", " toys ", "blocks", "S1", "sam",
        od, dd, 1, None if price is None else Decimal(price), Decimal(total),
        None if discount is None else Decimal(discount), None, " card", " town ", "state", "north ",
        dt.datetime.fromisoformat(loaded),
    )


@pytest.fixture(scope="module")
def edge_raw(spark):
    """A hand-made delivery with one defect per row (made up for the test)."""
    rows = [
        _row("O1", "C1", "P1", "03-04-2023", "05-04-2023", "20.00", "20.00", "0.10"),
        _row("O2", "C1", "P1", "10-05-2023", "12-05-2023", "12.00", "12.00", "-0.25"),
        _row("O3", "C2", "P1", "20-06-2023", "15-06-2023", None, "12.00", None),
        _row("O4", None, "P2", "03-04-2023", "09-04-2023", "20.00", "20.00", "0.00"),
        _row("O5", "C3", "P2", "01-07-2023", "02-07-2023", "6.00", "6.00", "0.00"),
        _row("O5", "C2", "P2", "01-07-2023", "02-07-2023", "6.00", "6.00", "0.00"),
        _row("O6", "C3", "P2", "31-02-2023", "02-03-2023", "6.00", "6.00", "0.00"),
        _row("O7", "C3", "P2", "01-08-2023", None, "6.00", "6.00", "0.00"),
        _row(None, "C4", "P2", "1-9-2023", " 2023-09-03 ", "7.00", "7.00", "0.00"),
        _row(None, "C4", "P2", "02-09-2023", "03-09-2023", "5.00", "5.00", "0.00"),
        _row("O8", "C4", None, "05-09-2023", "N/A", "9.00", "9.00", "0.00"),
    ]
    return spark.createDataFrame(rows, schemas.RAW_SALES)


def test_edge_rows_default(edge_raw):
    rows = C.clean_sales(edge_raw).collect()
    assert sorted(r.order_id or "" for r in rows) == ["", "", "O1", "O2", "O3", "O4"]
    got = {(r.order_id, r.customer_id): r for r in rows}
    o3 = got[("O3", "C2")]
    assert (o3.order_date, o3.delivery_date) == (dt.date(2023, 6, 15), dt.date(2023, 6, 20))
    assert o3.discount == Decimal("0.00") and o3.return_status == "Not Returned"
    assert got[("O2", "C1")].discount == Decimal("0.25")
    assert ("O4", "Unknown") in got
    assert got[(None, "C4")].category == "TOYS" and got[(None, "C4")].region == "NORTH"
    assert got[("O1", "C1")].order_date == dt.date(2023, 4, 3)


def test_edge_rows_keep_first(edge_raw):
    out = C.clean_sales(edge_raw, C.CleanConfig(duplicates="keep_first"))
    o5 = [r for r in out.collect() if r.order_id == "O5"]
    assert len(o5) == 1 and o5[0].customer_id == "C2"


def test_quarantine_accounts_for_every_removed_row(edge_raw):
    q = C.quarantined_rows(edge_raw)
    reasons = sorted((r.order_id or "", r.reason) for r in q.collect())
    assert reasons == [
        ("O5", "repeated_order_id"), ("O5", "repeated_order_id"),
        ("O6", "invalid_date"), ("O7", "invalid_date"), ("O8", "invalid_date"),
    ]
    assert q.count() + C.clean_sales(edge_raw).count() == edge_raw.count()


def test_schema_change_fails(spark, scratch, sf0001):
    bad = spark.read.parquet(f"{sf0001}/raw_ecommerce_data.parquet").withColumnRenamed("discount", "disc")
    path = f"{scratch}/bad_raw.parquet"
    bad.write.mode("overwrite").parquet(path)
    from tallyhouse.sources.tables import SchemaMismatch, read_table

    with pytest.raises(SchemaMismatch):
        read_table(spark, path, schemas.RAW_SALES, "raw_ecommerce_data")


def test_clean_job_writes_staging_backup_and_quarantine(spark, scratch, sf0001):
    res = C.run_clean_job(spark, f"{sf0001}/raw_ecommerce_data.parquet", f"{scratch}/clean_job")
    counts = res.counts.first()
    assert counts.raw_rows == 2700 and counts.staging_rows == res.staging.count()
    assert spark.read.parquet(res.backup_path).count() == counts.staging_rows
    assert spark.read.parquet(res.quarantine_path).count() == counts.removed_rows

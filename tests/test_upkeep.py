"""Upkeep of a loaded warehouse: repairs, corrections, histories, the dashboard refresh and return risk."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import audits, cleaning, corrections, dashboard, history, repair, reports, returns
from tallyhouse.sources import schemas
from tallyhouse.sources.tables import load
from tallyhouse.sources.warehouse import Warehouse, bootstrap, publish_tables
from tests.compare import assert_same, spark_rows
from tests.conftest import duck

CASES = [
    (history.run_customer_address_history, history.CUSTOMER_ADDRESS_HISTORY_SQL),
    (repair.run_repair_warehouse, repair.REPAIR_WAREHOUSE_SQL),
    (repair.run_complete_locations, repair.COMPLETE_LOCATIONS_SQL),
    (corrections.run_update_loaded_sales, corrections.UPDATE_LOADED_SALES_SQL),
    (dashboard.run_refresh_dashboard, dashboard.REFRESH_DASHBOARD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    assert_same(job(spark, data_dir), con, sql, [c[0] for c in con.execute(sql).description])


@pytest.fixture
def warehouse(spark, scratch, odd):
    return bootstrap(spark, os.path.join(scratch, uuid.uuid4().hex), odd, list(schemas.WAREHOUSE))


def staging_rows(spark, rows):
    """Staging rows from dicts; columns that a row leaves out are null."""
    return spark.createDataFrame([tuple(row.get(c) for c in cleaning.STAGING_COLUMNS) for row in rows], schemas.STAGING)


def test_a_returning_address_gets_a_new_period(spark):
    day = lambda n: dt.date(2024, 1, n)
    order = lambda n, city, order_id="a", who="C1": {"customer_id": who, "order_id": order_id, "order_date": day(n),
                                                   "city": city, "state": "S", "region": "R"}
    staged = staging_rows(spark, [
        order(1, "A"), order(3, "A"), order(4, "B"), order(4, "A", "0"), order(9, "A"), order(12, None), order(15, "A"),
        order(2, "X", who="Unknown"), order(5, "B", who="C2")])
    found = history.customer_address_history(staged)
    assert sorted(map(tuple, found.collect()), key=lambda r: (r[0], r[4])) == [
        ("C1", "A", "S", "R", day(1), day(4)), ("C1", "B", "S", "R", day(4), day(9)),
        ("C1", "A", "S", "R", day(9), None), ("C2", "B", "S", "R", day(5), None)]
    lines = spark.createDataFrame([("C1", day(2)), ("C1", day(8)), ("C1", day(30)), ("C2", day(1)), ("C3", day(1))],
                                  "customer_id string, order_date date")
    assert sorted((r.customer_id, r.order_date.day, r.city or "") for r in history.sales_at_address(lines, found).collect()) == [
        ("C1", 2, "A"), ("C1", 8, "B"), ("C1", 30, "A"), ("C2", 1, "B"), ("C3", 1, "")]


def test_periods_have_no_gaps_or_overlaps(spark, odd):
    rows = history.customer_address_history(cleaning.staging(spark, odd)).orderBy("customer_id", "valid_from").collect()
    for a, b in zip(rows, [*rows[1:], None]):
        same = b is not None and a.customer_id == b.customer_id
        assert a.valid_to == (b.valid_from if same else None)
        assert not same or (a.city, a.state, a.region) != (b.city, b.state, b.region)


def test_a_repaired_warehouse_keeps_its_rules(spark, warehouse):
    before = {n: spark_rows(warehouse.table(n)) for n in ("wh_products", "wh_fact_sales")}
    with pytest.raises(audits.ConstraintsBroken):
        audits.require_constraints(audits.constraint_violations({n: warehouse.table(n) for n in schemas.WAREHOUSE}))
    first = {r.table_name: r for r in repair.repair_warehouse(warehouse).collect()}
    assert first["wh_fact_sales"].rows_removed > 0 and first["wh_customers"].rows_added > 0
    audits.require_constraints(audits.constraint_violations({n: warehouse.table(n) for n in schemas.WAREHOUSE}))
    kept, removed = spark_rows(warehouse.table("wh_fact_sales")), spark_rows(warehouse.table(repair.REMOVED_SALES))
    assert sorted(map(str, kept + removed)) == sorted(map(str, before["wh_fact_sales"]))
    assert all((r.rows_removed, r.rows_added) == (0, 0) for r in repair.repair_warehouse(warehouse).collect())
    assert spark_rows(warehouse.table("wh_fact_sales")) == kept
    assert len(spark_rows(warehouse.table(repair.REMOVED_SALES))) == len(removed)


def test_a_warehouse_that_breaks_a_rule_is_not_published(spark, warehouse, monkeypatch):
    monkeypatch.setattr(repair, "placeholders", lambda name, dimension, tables: dimension.limit(0))
    version = warehouse.current_version()
    with pytest.raises(audits.ConstraintsBroken):
        repair.repair_warehouse(warehouse)
    assert warehouse.current_version() == version


def test_completing_locations_again_changes_nothing(spark, odd):
    customers = load(spark, odd, "wh_customers")
    once = repair.complete_locations(load(spark, odd, "wh_locations"), customers)
    assert spark_rows(repair.complete_locations(once, customers)) == spark_rows(once)


LINE = {"order_id": "O1", "customer_id": "C1", "product_id": "P1", "salesperson_id": "E1", "date_id": 1,
        "order_quantity": 2, "total_price": Decimal("10.00"), "discount": Decimal("0.10"), "return_status": None}


def test_corrections_fill_gaps_and_replace_values(spark, scratch):
    """Only the file with changed lines is rewritten, and a second run publishes nothing."""
    root = os.path.join(scratch, uuid.uuid4().hex)
    columns = schemas.columns(schemas.FACT_SALES)
    row = lambda **new: tuple({**LINE, **new}[c] for c in columns)
    files = [[row(), row(), row(order_id="O2", return_status="Not Returned")], [row(order_id="O9"), row(order_id="o1")]]
    for k, lines in enumerate(files):
        spark.createDataFrame(lines, schemas.FACT_SALES).coalesce(1).write.parquet(f"{root}/old/{k}")
    wh = Warehouse(spark, root)
    wh.publish({"wh_fact_sales": [f"{root}/old/0", f"{root}/old/1"]}, expected_version=None)
    sale = {"order_date": "01-02-2024", "delivery_date": "03-02-2024", "product_id": "P1"}
    raw = spark.createDataFrame([tuple({**sale, **r}.get(c) for c in cleaning.RAW_COLUMNS) for r in (
        {"order_id": "O1", "order_quantity": 3},  # no customer, discount or status: defaults only fill gaps
        {"order_id": "O2", "return_status": "Returned", "discount": Decimal("-0.20"), "customer_id": "C7"},
        {"order_id": "O9", "product_id": "P2", "order_quantity": 9})], schemas.RAW_SALES)
    updated = corrections.update_loaded_sales(wh, raw)
    assert spark_rows(updated) == spark_rows(spark.createDataFrame([
        *[row(order_quantity=3, return_status="Not Returned")] * 2,
        row(order_id="O2", return_status="Returned", discount=Decimal("0.20"), customer_id="C7"),
        row(order_id="O9"), row(order_id="o1")], schemas.FACT_SALES))
    parts = wh.manifest()["wh_fact_sales"]
    assert sum("/old/1/" in p for p in parts) == 1 and not any("/old/0" in p for p in parts)
    version = wh.current_version()
    corrections.update_loaded_sales(wh, raw)
    assert wh.current_version() == version


def test_dashboard_tables_equal_their_reports(spark, scratch, odd):
    s = reports.Slice(years=[2022, 2023], regions=["NORTH", "WEST"])
    names = ["wh_fact_sales", "wh_dates", "wh_products", "wh_customers", "wh_salespersons"]
    t = {n: load(spark, odd, n) for n in names}
    wh = Warehouse(spark, os.path.join(scratch, uuid.uuid4().hex))
    assert dashboard.refresh_dashboard(wh, t, s).count() == 17 == len(wh.table_names())
    lines = reports.sliced_sales(*[t[n] for n in names[:4]], s).select(*t["wh_fact_sales"].columns)
    dates, products = t["wh_dates"], t["wh_products"]
    for name, want in {
        "monthly_trend": reports.monthly_trend(lines, dates),
        "category_revenue_by_year": reports.category_revenue_by_year(lines, dates, products),
        "yearly_profit_discount_impact": reports.yearly_profit_discount_impact(lines, dates),
        "yearly_discount_pct": reports.yearly_discount_pct(lines, dates),
        "customer_category_analysis": reports.customer_category_analysis(lines, products),
        "top_bottom_customers": reports.top_bottom_customers(lines, t["wh_customers"]),
    }.items():
        assert spark_rows(wh.table(name).select(*want.columns)) == spark_rows(want), name


def test_a_stop_publishes_nothing(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, uuid.uuid4().hex))
    fails = spark.range(3).select(F.raise_error(F.lit("stopped on purpose")).cast("string").alias("x"))
    with pytest.raises(Exception, match="stopped on purpose"):
        publish_tables(wh, {"good": spark.range(3), "bad": fails})
    assert wh.current_version() is None


def test_of_two_jobs_that_publish_at_once_one_fails(spark, scratch, monkeypatch):
    wh = Warehouse(spark, os.path.join(scratch, uuid.uuid4().hex))
    wh.publish({"t": ["/one"]}, expected_version=None)
    monkeypatch.setattr(Warehouse, "current_version", lambda self: None)  # the other job looked before that
    with pytest.raises(FileExistsError):
        wh.publish({"t": ["/two"]}, expected_version=None)
    assert wh.manifest(0) == {"t": ["/one"]}


def test_a_heavy_returner_is_flagged(spark):
    """One customer returns everything, the others one line in ten; all buy alike."""
    sale = lambda c, k, returned: {
        "order_id": f"{c}-{k}", "customer_id": c, "product_id": f"P{k % 7}", "order_date": dt.date(2024, 1, 1),
        "order_quantity": 1 + k % 3, "unit_price": Decimal("5.00"), "total_price": Decimal("5.00"), "discount": Decimal("0.10"),
        "return_status": "Returned" if returned else "Not Returned", "payment_method": "CARD", "category": "TOYS"}
    staged = staging_rows(spark, [sale(f"C{c}", k, k % 10 == c % 10) for c in range(60) for k in range(20)]
                          + [sale("HEAVY", k, True) for k in range(20)] + [sale("Unknown", k, True) for k in range(5)])
    found = {r.customer_id: r for r in returns.return_risk_by_customer(returns.expected_returns(staged)).collect()}
    assert len(found) == 61 and [c for c, r in found.items() if r.flagged] == ["HEAVY"]
    heavy = found["HEAVY"]
    assert heavy.actual_returns == 20 and 0 < heavy.expected_returns < 5
    assert heavy.excess_returns == heavy.actual_returns - heavy.expected_returns


def test_return_risk_without_returns_or_lines(spark):
    staged = staging_rows(spark, [{"customer_id": "C1", "return_status": "Not Returned"}, {"customer_id": "C2"}])
    found = returns.return_risk_by_customer(returns.expected_returns(staged)).collect()
    assert sorted((r.customer_id, r.lines, r.actual_returns, r.expected_returns, r.flagged) for r in found) == [
        ("C1", 1, 0, 0.0, False), ("C2", 1, 0, 0.0, False)]
    assert returns.return_risk_by_customer(returns.expected_returns(staged.limit(0))).count() == 0

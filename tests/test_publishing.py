"""The summary behind the dashboard's filters, the sale lines filed by year, and deliveries of many files."""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.plans import reports, summary, wide_sales
from tallyhouse.sources.deliveries import files_under, ingest_files
from tallyhouse.sources.tables import load
from tallyhouse.sources.warehouse import Warehouse
from tests.compare import assert_same, spark_rows
from tests.conftest import duck

CASES = [
    (summary.run_dashboard_summary, summary.DASHBOARD_SUMMARY_SQL),
    (wide_sales.run_publish_sales_by_year, wide_sales.PUBLISH_SALES_BY_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    assert_same(job(spark, data_dir), con, sql, [c[0] for c in con.execute(sql).description])


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_the_summary_answers_any_choice_of_filters(spark, scratch, request, which):
    tables = [load(spark, request.getfixturevalue(which), f"wh_{n}") for n in ("fact_sales", "dates", "products", "customers")]
    wh = Warehouse(spark, os.path.join(scratch, uuid.uuid4().hex))
    summary.publish_summary(wh, reports.sliced_sales(*tables))
    sums, orders = wh.table("sales_sums"), wh.table("order_places")
    for chosen in (reports.Slice(), reports.DEFAULT_SLICE, reports.Slice(years=[2021, 2022], regions=["WEST", "NORTH"]),
                   reports.Slice(categories=["TOYS", "FURNITURE"]), reports.Slice(states=["no such state"])):
        assert spark_rows(summary.filtered_cards(sums, orders, chosen)) == spark_rows(reports.kpi_cards_filtered(*tables, chosen))


def test_an_order_counts_once_in_every_choice(spark):
    lines = spark.createDataFrame(
        [("A", 2023, "TOYS", "S", "N"), ("A", 2023, "BOOKS", "S", "N"), ("B", 2023, "TOYS", None, "N"), ("B", 2024, "TOYS", None, "N"),
         (None, 2023, "TOYS", "S", "N")], "order_id string, year int, category string, state string, region string") \
        .withColumn("total_price", F.lit(10).cast("decimal(12,2)")).withColumn("discount", F.lit(None).cast("decimal(5,2)"))
    sums, orders = summary.sales_sums(lines), summary.order_places(lines)
    figures = {tuple(r)[:5]: (r.orders, r.revenue) for r in summary.headline_figures(sums, orders).collect()}
    assert figures["", None, None, None, None] == (2, 50.0)
    assert figures["year", 2023, None, None, None] == (2, 40.0)
    assert figures["category", None, "TOYS", None, None] == (2, 40.0)
    assert figures["state", None, None, None, None] == (1, 20.0)
    both = summary.filtered_cards(sums, orders, reports.Slice(categories=["TOYS", "BOOKS"])).first()
    assert (both.orders, both.revenue) == (2, 50.0)


def test_sales_filed_by_year_can_be_read_alone(spark, scratch, odd):
    path = os.path.join(scratch, uuid.uuid4().hex)
    wide = wide_sales.wide_sales(load(spark, odd, "wh_fact_sales"), {n: load(spark, odd, f"wh_{n}") for n in wide_sales.ATTRIBUTES})
    published = wide_sales.publish_by_year(wide, path)
    assert_same(published.select(*wide.columns), duck(odd), wide_sales.WIDE_SALES_SQL)
    folders = [os.path.basename(os.path.dirname(r[0])) for r in
               published.where("year = 2023").select("_metadata.file_path").distinct().collect()]
    assert set(folders) == {"year=2023"}
    plan = published.where("year = 2023")._jdf.queryExecution().executedPlan().toString()
    assert "(year#" in plan.split("PartitionFilters:")[1].split("]")[0]
    before = spark_rows(published)
    with pytest.raises(AnalysisException):
        wide_sales.publish_by_year(wide.limit(1), path)
    assert spark_rows(published) == before


TABLE = T.StructType().add("id", "string").add("n", "integer").add("price", "decimal(10,2)").add("at", "timestamp")


def test_files_that_do_not_fit_are_refused_and_named(spark, scratch):
    folder = os.path.join(scratch, uuid.uuid4().hex)
    os.makedirs(f"{folder}/in/large")
    full = pa.table({"id": ["a", "a", None], "n": pa.array([1, 1, None], pa.int32()),
                     "price": pa.array([1, 1, None], pa.decimal128(10, 2)), "at": pa.array([0, 0, None], pa.timestamp("us", "UTC"))})
    text = full.set_column(1, "n", pa.array(["1", "1", "x"]))
    files = {"plain": full, "upper": full.rename_columns(["ID", "N", "PRICE", "AT"]), "turned": full.select(["at", "price", "n", "id"]),
             "more": full.append_column("note", pa.array([{"a": 1}] * 3)), "text": text, "short": full.drop_columns(["n", "at"]),
             "twice": full.append_column("ID", pa.array(["b"] * 3)), "empty": full.slice(0, 0),
             "large/part-1": full, "large/part-2": text}
    for name, table in files.items():
        pq.write_table(table, f"{folder}/in/{name}.parquet")
    with open(f"{folder}/in/broken.parquet", "w", encoding="utf-8") as out:
        out.write("deliberately not a Parquet file")
    report = ingest_files(files_under(spark, f"{folder}/in"), f"{folder}/raw", TABLE, name=r"/in/([^/.]+)")
    assert {r.file: (r.row_count, r.accepted, r.problem_column) for r in report.collect()} == {
        "plain": (3, True, None), "upper": (3, True, None), "turned": (3, True, None), "more": (3, True, None),
        "empty": (0, True, None), "text": (3, False, "n"), "short": (3, False, "n"), "twice": (3, False, "id"),
        "large": (6, False, "n"), "broken": (0, False, "id")}
    raw = spark.read.parquet(f"{folder}/raw")
    assert raw.schema == TABLE
    assert spark_rows(raw) == sorted(spark_rows(spark.read.parquet(f"{folder}/in/plain.parquet")) * 4, key=lambda r: (r[0] is None, r))
    with pytest.raises(AnalysisException):
        ingest_files(files_under(spark, f"{folder}/in"), f"{folder}/raw", TABLE, name=r"/in/([^/.]+)")


def test_a_delivery_without_a_fitting_file_gives_an_empty_table(spark, scratch):
    folder = os.path.join(scratch, uuid.uuid4().hex)
    os.makedirs(f"{folder}/in")
    pq.write_table(pa.table({"x": [1]}), f"{folder}/in/other.parquet")
    assert [tuple(r) for r in ingest_files(files_under(spark, f"{folder}/in"), f"{folder}/raw", TABLE).collect()] == [
        ("other", 1, False, "id")]
    assert spark.read.parquet(f"{folder}/raw").count() == 0

"""Streaming staging, daily revenue and late lines: same answers as the batch cleaning."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import cleaning
from tallyhouse.sources import schemas
from tallyhouse.streaming import staging_stream as S
from tests.compare import assert_same, spark_rows
from tests.conftest import duck

CASES = [
    (S.run_stream_raw_to_staging, S.STREAM_RAW_TO_STAGING_SQL),
    (S.run_stream_daily_net_revenue, S.STREAM_DAILY_NET_REVENUE_SQL),
    (S.run_stream_late_arrivals, S.STREAM_LATE_ARRIVALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


@pytest.fixture(scope="module")
def landing_files(spark, scratch, odd):
    """The odd raw table cut into eight files by arrival time, oldest first."""
    raw = spark.read.parquet(f"{odd}/raw_ecommerce_data.parquet")
    cuts = raw.select(F.percentile_approx(F.unix_micros("loaded_at"), [i / 8 for i in range(1, 8)], 1000)).first()[0]
    bounds = [None, *cuts, None]
    folder = os.path.join(scratch, "landing_parts")
    paths = []
    for i in range(8):
        lo, hi = bounds[i], bounds[i + 1]
        part = raw
        if lo is not None:
            part = part.where(F.unix_micros("loaded_at") > lo)
        if hi is not None:
            part = part.where(F.unix_micros("loaded_at") <= hi)
        out = os.path.join(folder, f"part{i}")
        part.coalesce(1).write.mode("overwrite").parquet(out)
        paths.append(next(os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet")))
    return raw, paths


def test_stop_and_restart_match_the_batch_cleaning(spark, scratch, landing_files):
    raw, paths = landing_files
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing, exist_ok=True)
    root = os.path.join(scratch, "stream_restart")
    for i, p in enumerate(paths[:3]):
        shutil.copy(p, os.path.join(landing, f"{i:03d}.parquet"))
    S.run_to_end(spark, landing, root, files_per_batch=1)
    # The job stops here; more files land; the job starts again on the same folders.
    for i, p in enumerate(paths[3:], start=3):
        shutil.copy(p, os.path.join(landing, f"{i:03d}.parquet"))
    out = S.run_to_end(spark, landing, root, files_per_batch=2)
    assert spark_rows(out.staging()) == spark_rows(cleaning.clean_sales(raw))
    # Running again with nothing new changes nothing.
    again = S.run_to_end(spark, landing, root, files_per_batch=2)
    batch = cleaning.clean_sales(raw)
    daily = batch.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_price").cast("double").alias("revenue"),
        F.sum(F.col("total_price") * (1 - F.col("discount"))).cast("double").alias("net_revenue"))
    assert spark_rows(again.daily_revenue()) == spark_rows(daily)
    late = batch.select("order_id", "order_date", "loaded_at", S.lag_days(F.col("order_date"), F.col("loaded_at"))
                        .alias("lag_days")).where(F.col("lag_days") > 30)
    assert spark_rows(again.late_lines()) == spark_rows(late)


@pytest.mark.parametrize("copies", [1, 2])
def test_deliveries_of_only_single_or_only_repeated_orders(spark, scratch, odd, copies):
    raw = spark.read.parquet(f"{odd}/raw_ecommerce_data.parquet").where("order_id is not null")
    raw = raw.dropDuplicates(["order_id"]).orderBy("order_id").limit(50)
    landing = os.path.join(scratch, f"landing_{copies}")
    for _ in range(copies):
        raw.coalesce(1).write.mode("append").parquet(landing)
    out = S.run_to_end(spark, landing, os.path.join(scratch, f"stream_{copies}"))
    assert spark_rows(out.staging()) == spark_rows(cleaning.clean_sales(spark.read.parquet(landing)))
    assert (out.staging().count() == 0) == (copies == 2)
    assert out.late_lines().count() <= out.staging().count()


def test_batches_keep_no_state_in_memory_and_take_back_what_repeats(spark, scratch):
    """Three files made up for the test: an order, its copy, a third copy, and one order without an id each time."""
    landing, root = os.path.join(scratch, "landing_thrice"), os.path.join(scratch, "stream_thrice")
    for n, price in enumerate(["10.00", None, "30.00"]):
        made = {"order_id": None, "order_date": "'05-03-2024'", "delivery_date": "'07-03-2024'",
                "loaded_at": "timestamp'2024-03-06'", "total_price": f"'{price}'" if price else None}
        rows = [{**made, "order_id": "'A'"}, made, {**made, "order_id": f"'B{n}'", "total_price": "'5.00'"}]
        lines = " UNION ALL ".join("SELECT " + ", ".join(
            f"CAST({row.get(f.name) or 'NULL'} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in schemas.RAW_SALES.fields) for row in rows)
        spark.sql(lines).coalesce(1).write.mode("append").parquet(landing)
        query = S.start(spark, landing, root)
        query.awaitTermination()
        assert not query.lastProgress or not query.lastProgress["stateOperators"]
        out, batch = S.Outputs(spark, root), cleaning.clean_sales(spark.read.parquet(landing))
        assert spark_rows(out.staging()) == spark_rows(batch)
        want = batch.agg(F.count(F.lit(1)), F.sum("total_price").cast("double")).first()
        assert tuple(out.daily_revenue().select("lines", "revenue").first()) == tuple(want)


def test_late_lines_of_orders_repeated_in_a_later_batch_are_taken_back(spark, scratch, odd):
    raw = spark.read.parquet(f"{odd}/raw_ecommerce_data.parquet").where("order_id is not null")
    late = cleaning.clean_sales(raw).where(S.lag_days(F.col("order_date"), F.col("loaded_at")) > 30)
    ids = [r.order_id for r in late.select("order_id").orderBy("order_id").limit(6).collect()]
    landing, root = os.path.join(scratch, "landing_late"), os.path.join(scratch, "stream_late_again")
    for some in (ids, ids[:2]):
        raw.where(F.col("order_id").isin(some)).coalesce(1).write.mode("append").parquet(landing)
        out = S.run_to_end(spark, landing, root)
    assert sorted(r.order_id for r in out.late_lines().collect()) == ids[2:]


def test_single_orders_are_counted_without_moving_their_values(spark):
    """Rows made up for the test: 1,000 single orders, one order repeated within the batch, one row without an id."""
    ids = [*map(str, range(1000)), "twice", "twice", None]
    rows = spark.createDataFrame([(i, 0, 1.0) for i in ids], "order_id string, batch_id bigint, price double").select(
        "order_id", "batch_id", F.to_date(F.lit("2024-03-05")).alias("order_date"),
        F.col("price").cast("decimal(12,2)").alias("total_price"), F.lit(0).cast("decimal(5,2)").alias("discount"))
    repeated = S.repeated_orders(rows, 0)
    assert [tuple(r) for r in repeated.collect()] == [("twice", 0)]
    suspects, single = S.split_by_keys(rows, repeated, ["order_id"])
    assert suspects.count() < 10 and single.count() > 990
    assert tuple(S.daily_changes(rows, repeated, 0).select("lines", "revenue").first()) == (1001, 1001)

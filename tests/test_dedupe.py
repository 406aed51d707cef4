"""Deduplication: exact results, and only rows whose key may repeat are moved."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import dedupe as D
from tallyhouse.plans import cleaning, star
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def keyed(spark):
    """2,000 rows in five partitions; keys 0-99 occur twice, every 50th row has no key."""
    ids = spark.range(0, 2000, 1, 5)
    key = F.when(F.col("id") % 50 != 7, F.when(F.col("id") >= 1900, F.col("id") - 1900).otherwise(F.col("id")))
    return ids.select(key.cast("string").alias("k"), "id", (F.floor(F.col("id") / 400)).cast("int").alias("part"))


def _expected(keyed, keep_first):
    groups = {}
    for r in sorted(keyed.collect(), key=lambda r: r.id):
        groups.setdefault(r.k if r.k is not None else ("none", r.id), []).append(r.id)
    return sorted(g[0] for g in groups.values() if keep_first or len(g) == 1)


@pytest.mark.parametrize("words", [1, 4, 1 << 20])
@pytest.mark.parametrize("keep_first", [False, True])
def test_exact_whatever_the_bitmap_holds(keyed, monkeypatch, words, keep_first):
    monkeypatch.setattr(D, "BITMAP_WORDS", words)
    out = D.first_per_key(keyed, ["k"], [F.col("id")]) if keep_first else D.drop_repeated_keys(keyed, ["k"])
    assert sorted(r.id for r in out.collect()) == _expected(keyed, keep_first)


@pytest.mark.parametrize("keep_first", [False, True])
def test_rows_with_single_keys_are_not_shuffled(keyed, keep_first):
    out = D.first_per_key(keyed, ["k"], [F.col("id")]) if keep_first else D.drop_repeated_keys(keyed, ["k"])
    stayed = out.where(F.col("id").between(100, 1899)).where(F.spark_partition_id() == F.col("part")).count()
    assert stayed >= 1790


@pytest.mark.parametrize("keep_first", [False, True])
def test_copies_that_were_left_out_before_do_not_count(keyed, keep_first):
    rows = keyed.where("id < 1950")  # keys 50-99 are single here, but not in the source
    order = [[F.col("id")]] if keep_first else []
    out = (D.first_per_key if keep_first else D.drop_repeated_keys)(rows, ["k"], *order, source=keyed)
    assert sorted(r.id for r in out.collect()) == _expected(rows, keep_first)


def test_keys_are_counted_in_partitions_that_stay_apart(keyed):
    plan = D.drop_repeated_keys(keyed, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan


def test_quarantine_moves_only_rows_that_may_be_repeated(spark, odd):
    raw = cleaning.raw_sales(spark, odd)
    ids = raw.where("order_id is not null").select("order_id")
    few = D.repeated_keys(ids, ["order_id"]).select("order_id")
    suspects, single = D.split_by_keys(raw, few, ["order_id"])
    assert single.join(few, "order_id", "left_semi").isEmpty()
    assert spark_rows(suspects.unionByName(single)) == spark_rows(raw)
    assert suspects.count() <= raw.join(few, "order_id", "left_semi").count() * 1.01 + 5


def test_only_rows_of_newest_dates_are_ranked(spark):
    rows = [("a", "2024-01-01", 1), ("a", "2024-01-02", None), ("a", None, 5), ("b", None, 1), ("b", None, None),
            ("c", "2024-03-01", 2), ("c", "2024-03-01", 3), ("c", "2024-02-01", 4), (None, "2024-05-01", 9)]
    df = spark.createDataFrame(rows, "k string, d string, price int").withColumn("d", F.col("d").cast("date"))
    found = lambda *when: sorted(((r.k, str(r.d), r.price) for r in D.on_newest_dates(df, ["k"], "d", when).collect()), key=str)
    newest = [("a", "2024-01-02", None), ("b", "None", 1), ("b", "None", None), ("c", "2024-03-01", 2), ("c", "2024-03-01", 3)]
    assert found() == sorted(newest, key=str)
    assert found(F.col("price").isNotNull()) == sorted([*newest, ("a", "2024-01-01", 1)], key=str)


@pytest.mark.parametrize("table", [star.dim_customers, star.dim_products, star.dim_salesperson, cleaning.latest_order_per_customer])
def test_dimensions_rank_only_rows_of_newest_dates(spark, odd, monkeypatch, table):
    staging = cleaning.staged(spark, odd)
    assert "_date" in table(staging)._jdf.queryExecution().toString()
    expected = spark_rows(table(staging))
    monkeypatch.setattr(D, "BITMAP_WORDS", 1)  # with a bitmap this small nearly all rows are ranked
    assert spark_rows(table(staging)) == expected

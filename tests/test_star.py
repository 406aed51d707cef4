"""Star-schema builders compared with reference SQL, plus the whole load."""

from __future__ import annotations

import pytest

from tallyhouse.plans import star as S
from tallyhouse.sources import schemas
from tallyhouse.sources.warehouse import Warehouse
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    (S.run_load_dim_customers, S.LOAD_DIM_CUSTOMERS_SQL),
    (S.run_load_dim_products, S.LOAD_DIM_PRODUCTS_SQL),
    (S.run_load_dim_salesperson, S.LOAD_DIM_SALESPERSON_SQL),
    (S.run_load_dim_dates, S.LOAD_DIM_DATES_SQL),
    (S.run_load_fact_sales, S.LOAD_FACT_SALES_SQL),
    (S.run_load_fact_sales_pair_dates, S.LOAD_FACT_SALES_PAIR_DATES_SQL),
    (S.run_fact_load_rejects, S.FACT_LOAD_REJECTS_SQL),
    (S.run_load_dim_locations, S.LOAD_DIM_LOCATIONS_SQL),
    (S.run_publish_cleaned_sales, S.PUBLISH_CLEANED_SALES_SQL),
    (S.run_audit_wrong_delivery_dates, S.AUDIT_WRONG_DELIVERY_DATES_SQL),
    (S.run_audit_date_fanout, S.AUDIT_DATE_FANOUT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_build_star_publishes_once_and_reruns_identically(spark, scratch, odd):
    root = f"{scratch}/star_wh"
    raw = f"{odd}/raw_ecommerce_data.parquet"
    first = dict(S.build_star(spark, raw, root).collect())
    con = duck(odd)
    want = dict(con.execute(S.BUILD_STAR_SCHEMA_SQL).fetchall())
    assert first == want
    wh = Warehouse(spark, root)
    assert wh.current_version() == 0
    fact_before = sorted(map(tuple, wh.table("fact_sales").collect()))
    second = dict(S.build_star(spark, raw, root).collect())
    assert second == first and wh.current_version() == 1
    assert sorted(map(tuple, wh.table("fact_sales").collect())) == fact_before


def test_failed_key_check_publishes_nothing(spark, scratch, sf0001):
    from pyspark.sql import functions as F

    tables = S.star_tables(S._staging(spark, sf0001))
    tables["dim_products"] = tables["dim_products"].unionByName(tables["dim_products"].limit(1))
    with pytest.raises(S.ConstraintViolation):
        S.require_clean_keys(tables)
    tables = S.star_tables(S._staging(spark, sf0001))
    tables["fact_sales"] = tables["fact_sales"].withColumn("date_id", F.col("date_id") + 100000)
    with pytest.raises(S.ConstraintViolation):
        S.require_clean_keys(tables)


def test_dense_ids_have_no_gaps(spark, sf001):
    d = S.run_load_dim_dates(spark, sf001)
    ids = sorted(r.date_id for r in d.select("date_id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_dense_ids_on_many_shuffled_rows(spark):
    from pyspark.sql import functions as F

    from tallyhouse.operators.keys import assign_dense_ids

    rows = spark.range(200_000).select((F.col("id") * 7919 % 200_003).cast("string").alias("k")).repartition(13)
    got = assign_dense_ids(rows, ["k"], "n", start_after=100, partitions=17)
    check = got.agg(F.min("n"), F.max("n"), F.count_distinct("n"), F.count(F.lit(1))).first()
    assert tuple(check) == (101, 200_100, 200_000, 200_000)
    ordered = got.orderBy("k").select("n").collect()
    assert [r.n for r in ordered] == list(range(101, 200_101))


def test_fact_and_rejects_account_for_staging(spark, odd):
    s = S._staging(spark, odd)
    fact = S.fact_sales(s, S.dim_dates(s))
    assert fact.count() + S.fact_rejects(s).count() == s.count()
    assert fact.select("order_id").distinct().count() == fact.count()


def test_star_switches(spark, sf0001):
    from pyspark.sql import functions as F

    s = S._staging(spark, sf0001)
    latest = S.star_tables(s, S.StarConfig(latest_order_only=True))
    fact = latest["fact_sales"]
    assert fact.groupBy("customer_id").count().where("count > 1").count() == 0
    placeholder = S.star_tables(s, S.StarConfig(locations="placeholder"))["dim_locations"]
    assert placeholder.where((F.col("city") != "Unknown") | (F.col("region") != "Unknown")).count() == 0
    pair = S.star_tables(s, S.StarConfig(date_key="pair"))
    wrong = pair["fact_sales"].join(pair["dim_dates"], "date_id").join(
        s.select("order_id", F.col("delivery_date").alias("own")), "order_id").where("delivery_date != own")
    assert wrong.count() == 0


def test_loads_refuse_null_and_repeated_keys(spark):
    line = ("O1", "C1", "P1", "E1", 1, 1, None, None, None)
    fact = lambda *rows: spark.createDataFrame(rows, schemas.FACT_SALES)
    assert S.loaded(spark, "fact_sales", fact(line), S.LINE_KEY, S.LINE_KEY).count() == 1
    with pytest.raises(Exception, match="null in required column product_id"):
        S.loaded(spark, "fact_sales", fact(line, ("O2", "C1", None, *line[3:])), S.LINE_KEY, S.LINE_KEY)
    with pytest.raises(S.ConstraintViolation, match="order_id, product_id"):
        S.loaded(spark, "fact_sales", fact(line, line), S.LINE_KEY, S.LINE_KEY)

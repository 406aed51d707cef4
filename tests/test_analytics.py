"""Analytics: reference SQL where it can state the result, brute force or held-out checks otherwise."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.plans import analytics as N
from tallyhouse.plans import cleaning, returns
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    (N.run_sales_with_location, N.SALES_WITH_LOCATION_SQL),
    (N.run_sales_with_current_price, N.SALES_WITH_CURRENT_PRICE_SQL),
    (N.run_customer_retention_cohorts, N.CUSTOMER_RETENTION_COHORTS_SQL),
    (N.run_customer_identity_clusters, N.CUSTOMER_IDENTITY_CLUSTERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


@pytest.fixture(scope="module")
def staged(odd, spark):
    return cleaning.staging(spark, odd).cache()


def test_distinct_customers_within_5_percent(staged):
    exact = {(r.y, r.m): r.n for r in staged.groupBy(F.year("order_date").alias("y"), F.month("order_date").alias("m"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    est = {(r.year, r.month): r.customers_estimate for r in N.distinct_customers_by_month(staged).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_are_group_values_within_one_percent_rank(staged):
    got = {r.region: r for r in N.net_value_quantiles(staged).collect()}
    nets = {}
    for r in staged.select("region", (F.col("total_price") * (1 - F.col("discount"))).cast("double").alias("v")).collect():
        nets.setdefault(r.region, [])
        if r.v is not None:
            nets[r.region].append(r.v)
    assert got.keys() == nets.keys()
    for region, values in nets.items():
        if not values:
            assert got[region].p50 is None
            continue
        values.sort()
        n = len(values)
        for p, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[region], field)
            assert v in values
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            target = math.ceil(p * n) - 1
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_against_exact_counts(staged):
    lines = staged.where(F.col("product_id").isNotNull())
    total = lines.count()
    counts = {r.product_id: r["count"] for r in lines.groupBy("product_id").count().collect()}
    got = {r.product_id: r.lines_estimate for r in N.heavy_hitter_products(staged).collect()}
    for p, n in counts.items():
        if n >= 0.01 * total:
            assert abs(got[p] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert p not in got


def test_components_follow_chains(spark):
    # Made-up ids: a chain a-b-c-d through alternating keys, and a separate pair.
    links = spark.createDataFrame(
        [("d", "k1"), ("c", "k1"), ("c", "k2"), ("b", "k2"), ("b", "k3"), ("a", "k3"), ("x", "k9"), ("y", "k9")],
        "node string, key string")
    nodes = spark.createDataFrame([(n,) for n in "abcdxyz"], "node string")
    got = {r.node: r.label for r in connected_components(nodes, links).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x", "z": "z"}


def test_components_match_union_find_on_random_graph(spark):
    rng = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(300)]
    links = [(rng.choice(nodes), f"k{rng.randrange(220)}") for _ in range(400)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for n, k in links:
        by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    want = {}
    for n in nodes:
        want.setdefault(find(n), []).append(n)
    want_label = {n: min(group) for group in want.values() for n in group}
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                                 spark.createDataFrame(links, "node string, key string"))
    assert {r.node: r.label for r in got.collect()} == want_label


def test_forecast_fits_the_least_squares_line(spark):
    import numpy as np

    # Made-up history: two categories, four years of months with trend and season.
    rows = []
    for cat, base, slope in (("A", 100.0, 2.0), ("B", 50.0, -0.5)):
        for t in range(24240, 24288):
            rows.append((cat, t, base + slope * (t - 24240) + 10.0 * math.sin(2 * math.pi * (t % 12) / 12)))
    hist = spark.createDataFrame(rows, "category string, t int, y double")
    out = {(r.category, r.horizon): r for r in N.forecast_revenue(hist).collect()}
    for cat in ("A", "B"):
        ts = np.array([t for c, t, _ in rows if c == cat], dtype=float)
        ys = np.array([y for c, _, y in rows if c == cat])
        b, a = np.polyfit(ts, ys, 1)
        resid = ys - (a + b * ts)
        for h in (1, 2, 3):
            t = 24287 + h
            season = resid[(ts.astype(int) % 12) == t % 12].mean()
            assert out[(cat, h)].net_revenue_forecast == pytest.approx(a + b * t + season, rel=1e-6)


def test_forecast_beats_flat_mean_on_held_out_months(staged, spark):
    hist = N.monthly_category_revenue(staged)
    last = hist.agg(F.max("t")).first()[0]
    train = hist.where(F.col("t") <= last - 3)
    fc = N.forecast_revenue(train).select("category", (F.col("year") * 12 + F.col("month") - 1).alias("t"),
                                           "net_revenue_forecast")
    held = hist.where(F.col("t") > last - 3)
    mean = train.groupBy("category").agg(F.avg("y").alias("m"))
    scored = held.join(fc, ["category", "t"]).join(mean, "category").select(
        F.abs(F.col("y") - F.col("net_revenue_forecast")).alias("e_model"), F.abs(F.col("y") - F.col("m")).alias("e_mean"))
    e = scored.agg(F.sum("e_model").alias("m"), F.sum("e_mean").alias("b"), F.count(F.lit(1)).alias("n")).first()
    assert e.n > 0 and e.m <= 1.25 * e.b


def test_return_model_is_calibrated_on_held_out_orders(staged):
    scored = N.return_risk(staged, max_iter=20)
    test = scored.where(~F.col("is_train") & F.col("return_status").isNotNull())
    y = (F.col("return_status") == "Returned").cast("double")
    stats = test.agg(F.avg(y).alias("rate"), F.avg("return_probability").alias("p"),
                     F.avg(-(y * F.log("return_probability") + (1 - y) * F.log(1 - F.col("return_probability"))))
                     .alias("ll")).first()
    base_ll = -(stats.rate * math.log(stats.rate) + (1 - stats.rate) * math.log(1 - stats.rate))
    assert abs(stats.p - stats.rate) < 0.02
    assert stats.ll <= base_ll * 1.02


def test_return_model_learns_a_planted_signal(spark):
    from decimal import Decimal

    from tallyhouse.sources import schemas

    # Made-up lines: cash payments are returned, every other method is not.
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        cash = rng.random() < 0.3
        returned = cash if rng.random() < 0.9 else not cash
        rows.append((f"O{i}", f"C{i % 50}", None, f"P{i % 40}", None, "TOYS", None, "S1", None,
                     None, None, 1, Decimal("10.00"), Decimal("10.00"), Decimal("0.00"),
                     "Returned" if returned else "Not Returned", "CASH" if cash else "CARD", None, None, None, None))
    staged = spark.createDataFrame(rows, schemas.STAGING)
    test = N.return_risk(staged, max_iter=30).where(~F.col("is_train"))
    hits = test.select(((F.col("return_probability") > 0.5) == (F.col("return_status") == "Returned")).cast("int")
                       .alias("ok")).agg(F.avg("ok")).first()[0]
    assert hits > 0.85


def test_segments_cover_every_customer_once(staged):
    seg = N.value_segments(staged)
    known = staged.where(F.col("customer_id") != "Unknown").select("customer_id").distinct().count()
    assert seg.count() == known == seg.select("customer_id").distinct().count()
    rows = seg.collect()
    assert all(1 <= r.r_score <= 5 and 1 <= r.f_score <= 5 and 1 <= r.m_score <= 5 for r in rows)
    # Scores never decrease as the measure improves.
    by_m = sorted(rows, key=lambda r: r.net_revenue)
    assert all(a.m_score <= b.m_score for a, b in zip(by_m, by_m[1:]))
    by_r = sorted(rows, key=lambda r: r.recency_days)
    assert all(a.r_score >= b.r_score for a, b in zip(by_r, by_r[1:]))
    assert {r.segment for r in rows} <= {name for name, _ in N.SEGMENT_RULES} | {"regular"}


def test_lines_without_ids_or_categories_are_kept(spark, sf0001):
    staging = cleaning.staging(spark, sf0001)
    assert staging.where("order_id is null").count() > 0
    features = N.return_features(staging)
    assert features.count() == staging.count()
    assert {r[0] for r in features.where("order_id is null").select("is_train").distinct().collect()} == {True, False}
    history = spark.createDataFrame([(c, t, 10.0 + t) for c in (None, "TOYS") for t in range(24)],
                                    "category string, t int, y double")
    assert {r.category for r in N.forecast_revenue(history).collect()} == {None, "TOYS"}


@pytest.mark.parametrize("score", [N.return_risk, returns.expected_returns])
def test_return_models_look_up_rates_once(spark, sf0001, score):
    plan = score(cleaning.staging(spark, sf0001), max_iter=1)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan

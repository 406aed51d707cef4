"""Analytics beyond the dashboard tables.

* sale lines enriched with location or current price,
* sketches (distinct customers per month, net-value quantiles per region,
  heavy-hitter products),
* customer identity clusters (connected components of shared name + city),
* retention cohorts, value segments (recency / frequency / net revenue),
* a monthly net-revenue forecast per category,
* a return-risk model trained and scored with Spark ML.

All of it runs as Spark aggregates, joins and windows over the cleaned
delivery or the warehouse; the only driver-side loop is the fixed-point
iteration of the clustering, which moves no rows to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import measures as M
from tallyhouse.functions.dates import month_index
from tallyhouse.functions.text import standardize
from tallyhouse.operators.components import connected_components
from tallyhouse.plans import cleaning
from tallyhouse.session import work_dir
from tallyhouse.sources.tables import load
from tallyhouse.sources.warehouse import snapshot

UNKNOWN_CUSTOMER = "Unknown"


# ---------------------------------------------------------------- enrichment


def sales_with_location(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Every fact line with the city, state, country and region of its customer's
    first location (smallest location id); all four null without one."""
    place = F.struct("location_id", "city", "state", "country", "region")
    first = locations.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.min(place).alias("_p"))
    return fact.join(first, "customer_id", "left").select(
        *fact.columns, *[F.col(f"_p.{c}").alias(c) for c in ("city", "state", "country", "region")])


def sales_with_current_price(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Fact lines of known products with the product's largest non-null price."""
    prices = products.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.max("unit_price").alias("unit_price"))
    return fact.join(prices, "product_id").select(*fact.columns, "unit_price")


# ---------------------------------------------------------------- sketches


def distinct_customers_by_month(staging: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per order month (relative error ``rsd``)."""
    d = F.col("order_date")
    return staging.groupBy(F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"))


def net_value_quantiles(staging: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of line net value per region (rank error 1/accuracy)."""
    net = M.line_net().cast("double")
    q = F.percentile_approx(net, [0.5, 0.9, 0.99], accuracy)
    return staging.groupBy("region").agg(q.alias("_q")).select(
        "region", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def heavy_hitter_products(staging: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of the lines that name a product, with their line counts.

    Per-product counts are one partial aggregate (exact, so any tolerance on
    the estimate holds); the total is a scalar over those counts.
    """
    counts = staging.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    return counts.where(F.col("_n") >= F.lit(min_share) * total).select(
        "product_id", F.col("_n").cast("double").alias("lines_estimate"))


# ---------------------------------------------------------------- identity clusters


def identity_links(staging: DataFrame) -> DataFrame:
    """Distinct (customer_id, key) pairs, key = normalized name and city; the unknown customer excluded."""
    return (
        staging.where(~F.col("customer_id").eqNullSafe(UNKNOWN_CUSTOMER)
                      & F.col("customer_name").isNotNull() & F.col("city").isNotNull())
        .select("customer_id", F.struct(standardize(F.col("customer_name")).alias("name"),
                                        standardize(F.col("city")).alias("city")).alias("key"))
        .distinct()
    )


def identity_clusters(staging: DataFrame) -> DataFrame:
    """Customer ids linked by identical normalized name and city, as clusters."""
    nodes = staging.where(~F.col("customer_id").eqNullSafe(UNKNOWN_CUSTOMER) & F.col("customer_id").isNotNull()) \
        .select(F.col("customer_id").alias("node"))
    links = identity_links(staging).withColumnRenamed("customer_id", "node")
    labels = connected_components(nodes, links)
    size = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(size, "label").select(
        F.col("node").alias("customer_id"), F.col("label").alias("cluster_id"), "cluster_size")


# ---------------------------------------------------------------- cohorts and segments


def _known_customers(staging: DataFrame) -> DataFrame:
    return staging.where(~F.col("customer_id").eqNullSafe(UNKNOWN_CUSTOMER) & F.col("customer_id").isNotNull())


def retention_cohorts(staging: DataFrame) -> DataFrame:
    """Active customers per first-order month cohort and months since that month."""
    active = _known_customers(staging).select("customer_id", month_index(F.col("order_date")).alias("m")).distinct()
    first = active.groupBy("customer_id").agg(F.min("m").alias("cohort"))
    sized = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    per = active.join(first, "customer_id").groupBy("cohort", (F.col("m") - F.col("cohort")).alias("months_since")) \
        .agg(F.count(F.lit(1)).alias("active_customers"))
    return per.join(sized, "cohort").select(
        (F.floor(F.col("cohort") / 12)).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("months_since").cast("int"), F.col("active_customers").cast("bigint"),
        F.col("cohort_size").cast("bigint"))


# RFM segment rules on 1-5 scores (5 best), checked in this order; the first
# that holds names the segment, and customers matching none are 'regular'.
SEGMENT_RULES = [
    ("champions", lambda r, f, m: (r >= 4) & (f >= 4) & (m >= 4)),
    ("loyal", lambda r, f, m: f >= 4),
    ("big_spenders", lambda r, f, m: m >= 4),
    ("new_customers", lambda r, f, m: (r >= 4) & (f <= 2)),
    ("at_risk", lambda r, f, m: (r <= 2) & (f >= 3)),
    ("lost", lambda r, f, m: (r <= 2) & (f <= 2)),
]


def _score(x: Column, cuts: Column, higher_is_better: bool = True) -> Column:
    """1-5 by position among the four quintile cut points."""
    above = sum((x > cuts[i]).cast("int") for i in range(4))
    return (F.lit(1) + above) if higher_is_better else (F.lit(5) - above)


def value_segments(staging: DataFrame) -> DataFrame:
    """Recency, frequency and net revenue per customer, 1-5 scores, and a segment.

    Recency counts days from the customer's last order to the last order date
    of the delivery. Scores are quintiles from approximate percentiles (one
    distributed aggregate); no window ever sorts all customers.
    """
    every = staging.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"), F.count_distinct("order_id").alias("frequency"),
        M.net_revenue_sum().cast("double").alias("net_revenue"))
    # The delivery's last order date, taken from the per-customer table rather than another scan.
    as_of = every.select(F.max("last_order")).scalar()
    per = every.where(F.col("customer_id") != F.lit(UNKNOWN_CUSTOMER)).withColumn(
        "recency_days", F.datediff(as_of, F.col("last_order")))
    probs = [0.2, 0.4, 0.6, 0.8]
    cuts = per.agg(
        F.percentile_approx("recency_days", probs, 10_000).alias("r"),
        F.percentile_approx("frequency", probs, 10_000).alias("f"),
        F.percentile_approx("net_revenue", probs, 10_000).alias("m"))
    r_cut, f_cut, m_cut = (cuts.select(c).scalar() for c in ("r", "f", "m"))
    scored = per.select(
        "customer_id", "recency_days", F.col("frequency").cast("bigint"), "net_revenue",
        _score(F.col("recency_days"), r_cut, higher_is_better=False).alias("r_score"),
        _score(F.col("frequency"), f_cut).alias("f_score"),
        _score(F.col("net_revenue"), m_cut).alias("m_score"))
    seg = F.lit("regular")
    scores = (F.col("r_score"), F.col("f_score"), F.col("m_score"))
    for name, rule in reversed(SEGMENT_RULES):
        seg = F.when(rule(*scores), F.lit(name)).otherwise(seg)
    return scored.withColumn("segment", seg)


# ---------------------------------------------------------------- forecast


_NO_CATEGORY = "\0"  # stands for null, which joins can't match


@dataclass(frozen=True)
class ForecastConfig:
    horizon: int = 3


def monthly_category_revenue(staging: DataFrame) -> DataFrame:
    """Net revenue per (category, month index); lines without a category form a group of their own."""
    return staging.groupBy(
        "category", month_index(F.col("order_date")).alias("t")).agg(M.net_revenue_sum().cast("double").alias("y"))


def forecast_revenue(history: DataFrame, cfg: ForecastConfig = ForecastConfig(), last: Column | None = None) -> DataFrame:
    """Trend plus month-of-year seasonality per category, projected ``horizon`` months ahead.

    ``history``: (category, t, y) with t a month index. A least-squares line
    y = a + b t is fitted per category from five running sums (one
    aggregate); the seasonal effect of a calendar month is the mean residual
    of that month; the band is +-1.96 residual standard deviations after the
    seasonal effect. Forecast months follow the last month of the whole
    history (or ``last``). The null category is forecast like any other.
    """
    history = history.withColumn("category", F.coalesce("category", F.lit(_NO_CATEGORY)))
    sums = history.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("y")).alias("sty"))
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    coef = sums.select("category", "n", slope.alias("b"), "st", "sy").select(
        "category", "n", "b", ((F.col("sy") - F.col("b") * F.col("st")) / F.col("n")).alias("a"))
    resid = history.join(coef, "category").select(
        "category", (F.col("t") % 12).alias("moy"), (F.col("y") - F.col("a") - F.col("b") * F.col("t")).alias("e"))
    season = resid.groupBy("category", "moy").agg(F.avg("e").alias("s"))
    spread = resid.join(season, ["category", "moy"]).groupBy("category").agg(
        F.coalesce(F.stddev_samp(F.col("e") - F.col("s")), F.lit(0.0)).alias("sd"))
    end = last if last is not None else history.select(F.max("t")).scalar()
    ahead = coef.join(spread, "category").select(
        "category", "a", "b", "sd", "n", F.explode(F.sequence(F.lit(1), F.lit(cfg.horizon))).alias("horizon")
    ).withColumn("t", end + F.col("horizon"))
    out = ahead.join(season, (ahead.category == season.category) & ((ahead.t % 12) == season.moy), "left").select(
        ahead.category, "t", "horizon", "n",
        (F.col("a") + F.col("b") * F.col("t") + F.coalesce(F.col("s"), F.lit(0.0))).alias("forecast"), "sd")
    return out.select(
        F.nullif("category", F.lit(_NO_CATEGORY)).alias("category"), F.floor(F.col("t") / 12).cast("int").alias("year"), (F.col("t") % 12 + 1).cast("int").alias("month"),
        F.col("horizon").cast("int"), F.col("forecast").alias("net_revenue_forecast"),
        (F.col("forecast") - 1.96 * F.col("sd")).alias("lower"), (F.col("forecast") + 1.96 * F.col("sd")).alias("upper"),
        F.col("n").cast("bigint").alias("history_months"))


# ---------------------------------------------------------------- return risk


def return_features(staging: DataFrame) -> DataFrame:
    """Every line with its label, the model's raw features and its split.

    Missing amounts are filled from the other amounts of the line (price from
    total and quantity, and back), else 0, so no feature is ever NaN.
    """
    qty = F.coalesce(F.col("order_quantity").cast("double"), F.lit(1.0))
    price = F.coalesce(F.col("unit_price").cast("double"), F.col("total_price").cast("double") / qty, F.lit(0.0))
    total = F.coalesce(F.col("total_price").cast("double"), price * qty)
    # Lines of one order share a split; a line without an order id is split by its other values.
    unit = F.when(F.col("order_id").isNotNull(), F.xxhash64("order_id")).otherwise(
        F.xxhash64("customer_id", "product_id", "order_date", "total_price", "order_quantity"))
    return staging.select(
        "order_id", "product_id", "customer_id", "return_status",
        (F.col("return_status") == F.lit("Returned")).cast("double").alias("label"),
        F.coalesce(F.col("discount"), F.lit(Decimal("0"))).cast("double").alias("discount"),
        price.alias("unit_price"), total.alias("total_price"), qty.alias("order_quantity"),
        F.coalesce(F.col("payment_method"), F.lit("NONE")).alias("payment_method"),
        F.coalesce(F.col("category"), F.lit("NONE")).alias("category"),
        (F.pmod(unit, F.lit(10)) < 8).alias("is_train"))


def _with_rate(data: DataFrame, key: str, prior: float, weight: float = 20.0) -> DataFrame:
    """Add ``<key>_rate``, a smoothed return rate of ``key`` learned from training lines.

    A training line's own label is left out of its rate (leave-one-out), so
    the model cannot learn the label from the encoding; held-out lines use
    every training line of the key.
    """
    stats = data.where("is_train").groupBy(key).agg(F.sum("label").alias("_r"), F.count(F.lit(1)).alias("_n"))
    counted = F.col("is_train") & F.col(key).isNotNull()  # a line without a key is in no key's statistics
    own = F.when(counted, F.col("label")).otherwise(F.lit(0.0))
    own_n = F.when(counted, F.lit(1)).otherwise(F.lit(0))
    rate = (F.coalesce(F.col("_r"), F.lit(0.0)) - own + F.lit(prior * weight)) / (
        F.coalesce(F.col("_n"), F.lit(0)) - own_n + F.lit(weight))
    return data.join(stats, key, "left").withColumn(f"{key}_rate", rate).drop("_r", "_n")


def return_risk(staging: DataFrame, max_iter: int = 50) -> DataFrame:
    """Train a logistic regression on 80% of orders and score every line.

    Features: discount, unit price, line total, quantity, payment method and
    category (one-hot), and smoothed product and customer return rates
    learned from the training orders. The split is a hash of the order id, so
    it is stable across runs. Output per line: the probability of a return,
    whether it is above the training base rate, and which split it was in.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    data = return_features(staging)
    train = data.where("is_train")
    prior = train.select(F.avg("label")).first()[0] or 0.0
    # Fitting and scoring pass over the rows many times; written once, the rates are looked up once.
    full = snapshot(_with_rate(_with_rate(data, "product_id", prior), "customer_id", prior),
                    f"{work_dir(staging.sparkSession, 'return_risk')}/lines")
    stages = [
        StringIndexer(inputCols=["payment_method", "category"], outputCols=["pm_i", "cat_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["pm_i", "cat_i"], outputCols=["pm_v", "cat_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["discount", "unit_price", "total_price", "order_quantity", "product_id_rate",
                                   "customer_id_rate", "pm_v", "cat_v"], outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.01,
                           standardization=True),
    ]
    model = Pipeline(stages=stages).fit(full.where("is_train"))
    scored = model.transform(full)
    from pyspark.ml.functions import vector_to_array

    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "order_id", "product_id", "customer_id", "return_status", prob.alias("return_probability"),
        (prob > F.lit(prior)).alias("above_base_rate"), "is_train")


# ---------------------------------------------------------------- queries over a data folder


def run_sales_with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_with_location(load(spark, data_dir, "wh_fact_sales"), load(spark, data_dir, "wh_locations"))


def run_sales_with_current_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_with_current_price(load(spark, data_dir, "wh_fact_sales"), load(spark, data_dir, "wh_products"))


def run_approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_customers_by_month(cleaning.staging(spark, data_dir))


def run_approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return net_value_quantiles(cleaning.staging(spark, data_dir))


def run_approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitter_products(cleaning.staging(spark, data_dir))


def run_customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity_clusters(cleaning.staged(spark, data_dir))


def run_customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention_cohorts(cleaning.staging(spark, data_dir))


def run_customer_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_segments(cleaning.staging(spark, data_dir))


def run_monthly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_revenue(monthly_category_revenue(cleaning.staging(spark, data_dir)))


def run_return_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return return_risk(cleaning.staged(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

SALES_WITH_LOCATION_SQL = """
WITH first AS (
  SELECT customer_id, arg_min(struct_pack(city := city, state := state, country := country, region := region),
                              location_id) AS p
  FROM wh_locations WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT f.*, p.city, p.state, p.country, p.region FROM wh_fact_sales f LEFT JOIN first USING (customer_id)
"""

SALES_WITH_CURRENT_PRICE_SQL = """
SELECT f.*, p.unit_price FROM wh_fact_sales f
JOIN (SELECT product_id, max(unit_price) AS unit_price FROM wh_products WHERE product_id IS NOT NULL GROUP BY 1) p
USING (product_id)
"""

CUSTOMER_RETENTION_COHORTS_SQL = cleaning.STAGING_CTE_SQL + """
, active AS (
  SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS m
  FROM staging WHERE customer_id IS DISTINCT FROM 'Unknown'
),
first AS (SELECT customer_id, min(m) AS cohort FROM active GROUP BY 1),
sized AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT (cohort // 12)::INTEGER AS cohort_year, (cohort % 12 + 1)::INTEGER AS cohort_month,
       (m - cohort)::INTEGER AS months_since, count(*)::BIGINT AS active_customers,
       any_value(cohort_size)::BIGINT AS cohort_size
FROM active JOIN first USING (customer_id) JOIN sized USING (cohort)
GROUP BY cohort, m - cohort
"""

CUSTOMER_IDENTITY_CLUSTERS_SQL = cleaning.STAGING_CTE_SQL + """
, nodes AS (SELECT DISTINCT customer_id FROM staging WHERE customer_id IS DISTINCT FROM 'Unknown'),
links AS (
  SELECT DISTINCT customer_id, upper(trim(customer_name)) AS name, upper(trim(city)) AS city FROM staging
  WHERE customer_id IS DISTINCT FROM 'Unknown' AND customer_name IS NOT NULL AND city IS NOT NULL
),
edges AS (
  SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst FROM links a JOIN links b USING (name, city)
),
reach AS (
  WITH RECURSIVE r(src, dst) AS (
    SELECT customer_id, customer_id FROM nodes
    UNION
    SELECT r.src, e.dst FROM r JOIN edges e ON r.dst = e.src
  )
  SELECT src, min(dst) AS cluster_id FROM r GROUP BY src
)
SELECT src AS customer_id, cluster_id, (count(*) OVER (PARTITION BY cluster_id))::BIGINT AS cluster_size FROM reach
"""

"""The dashboard's report tables over the warehouse.

Every report reads sale lines from the fact (repeats included) and attaches
dimension attributes by key. Where a dimension key may hold several rows, the
smallest non-null attribute is taken, so no join ever multiplies a line.

Plans aggregate before they join wherever the grain allows: lines are first
reduced to the report grain (or to grain x order, for distinct order counts)
and only then meet the dimension attributes, so a hot customer or salesperson
is collapsed on the map side before any shuffle. Per-salesperson tables are
bounded by the sales team and may use a window over all their rows; customer
tables are not, and never do.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import measures as M
from tallyhouse.plans.cleaning import staging
from tallyhouse.sources.tables import load

UNKNOWN_CUSTOMER = "Unknown"


# ---------------------------------------------------------------- attribute lookups


def salesperson_names(salespersons: DataFrame) -> DataFrame:
    return salespersons.groupBy("salesperson_id").agg(F.min("salesperson_name").alias("salesperson_name"))


def customer_names(customers: DataFrame) -> DataFrame:
    return customers.groupBy("customer_id").agg(F.min("customer_name").alias("customer_name"))


def customer_geography(customers: DataFrame) -> DataFrame:
    return customers.groupBy("customer_id").agg(F.min("state").alias("state"), F.min("region").alias("region"))


def product_categories(products: DataFrame) -> DataFrame:
    return products.groupBy("product_id").agg(F.min("category").alias("category"))


def date_parts(dates: DataFrame) -> DataFrame:
    """year and month per date key (one row per key; the smallest if a key repeats)."""
    return dates.groupBy("date_id").agg(F.min("year").alias("year"), F.min("month").alias("month"))


def _finish(df: DataFrame, keys: list[str], wanted: list[str], cfg: M.MeasureConfig = M.DEFAULT) -> DataFrame:
    m = M.finish(cfg)
    return df.select(*keys, *[m[c].alias(c) for c in wanted])


def measures_by(lines: DataFrame, keys: list[str], wanted: list[str], cfg: M.MeasureConfig = M.DEFAULT) -> DataFrame:
    """``wanted`` measures per ``keys`` over sale lines."""
    return _finish(lines.groupBy(*keys).agg(*M.base_sums()), keys, wanted, cfg)


# ---------------------------------------------------------------- home page


def net_revenue_by_salesperson(fact: DataFrame, salespersons: DataFrame) -> DataFrame:
    """Net revenue per salesperson and its share of all lines' net revenue."""
    per = fact.groupBy("salesperson_id").agg(M.net_revenue_sum().alias("net_d"))
    total = F.sum("net_d").over(Window.partitionBy())
    return per.join(salesperson_names(salespersons), "salesperson_id", "left").select(
        "salesperson_id", "salesperson_name", F.col("net_d").cast("double").alias("net_revenue"),
        M.ratio(F.col("net_d"), total).alias("share"))


def revenue_vs_profit(fact: DataFrame, cfg: M.MeasureConfig = M.DEFAULT) -> DataFrame:
    """Overall revenue, net revenue and profit as (measure, value) rows."""
    wide = measures_by(fact, [], ["revenue", "net_revenue", "profit"], cfg)
    return wide.unpivot([], ["revenue", "net_revenue", "profit"], "measure", "value")


SEVEN_KPIS = ["revenue", "net_revenue", "orders", "aov", "discount_pct", "profit", "profit_ratio"]


def sales_kpi_table(fact: DataFrame, salespersons: DataFrame, cfg: M.MeasureConfig = M.DEFAULT) -> DataFrame:
    """All seven measures per salesperson plus a grand-total row, in one rollup pass."""
    rolled = fact.rollup("salesperson_id").agg(*M.base_sums(), F.grouping("salesperson_id").alias("_g"))
    kpis = _finish(rolled, ["salesperson_id", "_g"], SEVEN_KPIS, cfg)
    named = kpis.join(salesperson_names(salespersons), "salesperson_id", "left")
    is_total = F.col("_g") == 1
    return named.select(
        F.when(~is_total, F.col("salesperson_id")).alias("salesperson_id"),
        F.when(~is_total, F.col("salesperson_name")).alias("salesperson_name"),
        is_total.alias("is_total"), *SEVEN_KPIS)


def profit_comparison(fact: DataFrame, salespersons: DataFrame, cfg: M.MeasureConfig = M.DEFAULT) -> DataFrame:
    """Profit per salesperson, the team mean over salespeople, and the gap to it."""
    per = measures_by(fact, ["salesperson_id"], ["profit"], cfg)
    mean = F.avg("profit").over(Window.partitionBy())
    return per.join(salesperson_names(salespersons), "salesperson_id", "left").select(
        "salesperson_id", "salesperson_name", "profit", mean.alias("team_mean_profit"),
        (F.col("profit") - mean).alias("gap"))


# ---------------------------------------------------------------- sales analysis


def _with_dates(fact: DataFrame, dates: DataFrame) -> DataFrame:
    return fact.join(date_parts(dates), "date_id", "left")


def monthly_trend(fact: DataFrame, dates: DataFrame, cfg: M.MeasureConfig = M.DEFAULT) -> DataFrame:
    """Revenue, net revenue, orders and profit per (year, month); undated lines form the null year."""
    return measures_by(_with_dates(fact, dates), ["year", "month"], ["revenue", "net_revenue", "orders", "profit"], cfg)


def category_revenue_by_year(fact: DataFrame, dates: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and net revenue per (year, product category).

    Lines are first summed per (date key, product), which shrinks the fact
    before it meets the two lookups.
    """
    pre = fact.groupBy("date_id", "product_id").agg(M.revenue_sum().alias("r"), M.net_revenue_sum().alias("n"))
    return category_years(
        pre.join(date_parts(dates), "date_id", "left").join(product_categories(products), "product_id", "left"))


def category_years(sums: DataFrame) -> DataFrame:
    """The report from partial sums ``r`` (revenue) and ``n`` (net revenue) with their year and category."""
    return sums.groupBy("year", "category").agg(
        F.sum("r").cast("double").alias("revenue"), F.sum("n").cast("double").alias("net_revenue"))


def yearly_profit_discount_impact(fact: DataFrame, dates: DataFrame, cfg: M.MeasureConfig = M.DEFAULT) -> DataFrame:
    """Per year: profit before discount, the discount given, and profit after it."""
    pre = fact.groupBy("date_id").agg(M.revenue_sum().alias("r"), M.discount_sum().alias("d"))
    return discount_impact(pre.join(date_parts(dates), "date_id", "left"), cfg)


def discount_impact(sums: DataFrame, cfg: M.MeasureConfig = M.DEFAULT) -> DataFrame:
    """The report from partial sums ``r`` (revenue) and ``d`` (discount) with their year."""
    per_year = sums.groupBy("year").agg(
        F.coalesce(F.sum("r"), F.lit(0)).alias("r"), F.coalesce(F.sum("d"), F.lit(0)).alias("d"))
    before = F.col("r") - F.lit(cfg.cost_ratio) * F.col("r")
    return per_year.select(
        "year", before.cast("double").alias("profit_before_discount"),
        F.col("d").cast("double").alias("discount_given"), (before - F.col("d")).cast("double").alias("profit"))


KPI_CARDS = ["revenue", "orders", "aov", "discount_pct"]


def kpi_cards(fact: DataFrame, cfg: M.MeasureConfig = M.DEFAULT) -> DataFrame:
    """One row: revenue, orders, average order value, discount percentage."""
    return measures_by(fact, [], KPI_CARDS, cfg)


# ---------------------------------------------------------------- customer insights


def customer_revenue_orders(fact: DataFrame, customers: DataFrame) -> DataFrame:
    per = measures_by(fact, ["customer_id"], ["net_revenue", "orders"])
    return per.join(customer_names(customers), "customer_id", "left").select(
        "customer_id", "customer_name", "net_revenue", "orders")


def customer_category_analysis(fact: DataFrame, products: DataFrame) -> DataFrame:
    lines = fact.join(product_categories(products), "product_id", "left")
    return measures_by(lines, ["customer_id", "category"], ["net_revenue", "orders"])


def top_bottom_customers(fact: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best and ``n`` worst customers by net revenue, the unknown customer excluded.

    Each side is a distributed top-n (per-partition top-n, then a merge of
    those), never a sort of every customer.
    """
    per = (fact.where(~F.col("customer_id").eqNullSafe(UNKNOWN_CUSTOMER))
           .groupBy("customer_id").agg(M.net_revenue_sum().alias("net_d")))
    top = per.orderBy(F.col("net_d").desc(), F.col("customer_id").asc()).limit(n)
    bottom = per.orderBy(F.col("net_d").asc(), F.col("customer_id").asc()).limit(n)

    def ranked(df: DataFrame, side: str, order) -> DataFrame:
        w = Window.partitionBy(F.lit(side)).orderBy(*order)
        return df.select(F.lit(side).alias("side"), F.row_number().over(w).cast("int").alias("rank"),
                         "customer_id", "net_d")

    both = ranked(top, "top", [F.col("net_d").desc(), F.col("customer_id").asc()]).unionByName(
        ranked(bottom, "bottom", [F.col("net_d").asc(), F.col("customer_id").asc()]))
    return both.join(customer_names(customers), "customer_id", "left").select(
        "side", "rank", "customer_id", "customer_name", F.col("net_d").cast("double").alias("net_revenue"))


def net_revenue_by_state_region(fact: DataFrame, customers: DataFrame, cfg: M.MeasureConfig = M.DEFAULT) -> DataFrame:
    """Net revenue, orders and profit per customer (state, region).

    Lines are reduced to one row per (customer, order) before the customer
    lookup, so the join sees orders, not lines.
    """
    pre = fact.groupBy("customer_id", "order_id").agg(
        M.revenue_sum().alias("r"), M.net_revenue_sum().alias("n"))
    geo = pre.join(customer_geography(customers), "customer_id", "left")
    per = geo.groupBy("state", "region").agg(
        F.sum("r").alias("revenue_d"), F.sum("n").alias("net_d"),
        F.count_distinct("order_id").alias("orders"), F.lit(None).cast("decimal(38,4)").alias("discount_d"))
    return _finish(per, ["state", "region"], ["net_revenue", "orders", "profit"], cfg)


# ---------------------------------------------------------------- profits and discounts


def discount_vs_profit(fact: DataFrame, cfg: M.MeasureConfig = M.DEFAULT) -> DataFrame:
    lines = fact.withColumn("discount", F.coalesce(F.col("discount"), F.lit(Decimal("0.00")).cast("decimal(5,2)")))
    return measures_by(lines, ["discount"], ["net_revenue", "orders", "profit", "profit_ratio"], cfg)


def yearly_discount_pct(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Discount percentage per year and its change from the year before."""
    pre = fact.groupBy("date_id").agg(M.revenue_sum().alias("r"), M.discount_sum().alias("d"))
    return discount_years(pre.join(date_parts(dates), "date_id", "left"))


def discount_years(sums: DataFrame) -> DataFrame:
    """The report from partial sums ``r`` (revenue) and ``d`` (discount) with their year.

    The year table is tiny (one row per year), so the previous year is found
    with a lag over it; a gap year gives a null change.
    """
    per_year = sums.groupBy("year").agg(F.sum("r").alias("r"), F.sum("d").alias("d"))
    pct = per_year.select("year", M.ratio(F.coalesce(F.col("d"), F.lit(0)) * 100, F.coalesce(F.col("r"), F.lit(0)))
                          .alias("discount_pct"))
    w = Window.partitionBy(F.col("year").isNull()).orderBy("year")
    prev_year, prev_pct = F.lag("year").over(w), F.lag("discount_pct").over(w)
    return pct.select("year", "discount_pct",
                      F.when(F.col("year").isNotNull() & (prev_year == F.col("year") - 1),
                             F.col("discount_pct") - prev_pct).alias("change_pct_points"))


def discounted_vs_full_price(fact: DataFrame, cfg: M.MeasureConfig = M.DEFAULT) -> DataFrame:
    lines = fact.withColumn("discounted", F.coalesce(F.col("discount"), F.lit(0)) > 0)
    return measures_by(lines, ["discounted"], ["revenue", "net_revenue", "orders", "profit"], cfg)


# ---------------------------------------------------------------- salesperson performance


def _per_salesperson(fact: DataFrame, salespersons: DataFrame, wanted: list[str], cfg=M.DEFAULT) -> DataFrame:
    per = measures_by(fact, ["salesperson_id"], wanted, cfg)
    return per.join(salesperson_names(salespersons), "salesperson_id", "left").select(
        "salesperson_id", "salesperson_name", *wanted)


def salesperson_performance(fact: DataFrame, salespersons: DataFrame, cfg=M.DEFAULT) -> DataFrame:
    return _per_salesperson(fact, salespersons, ["revenue", "net_revenue", "aov", "profit"], cfg)


def revenue_profit_ratio(fact: DataFrame, salespersons: DataFrame, cfg=M.DEFAULT) -> DataFrame:
    return _per_salesperson(fact, salespersons, ["net_revenue", "profit", "profit_ratio"], cfg)


def profit_leaderboard(fact: DataFrame, salespersons: DataFrame, n: int = 10, cfg=M.DEFAULT) -> DataFrame:
    """The ``n`` salespeople with the highest profit, ties to the smaller id, ranked 1..n."""
    per = measures_by(fact, ["salesperson_id"], ["profit"], cfg)
    order = [F.col("profit").desc(), F.col("salesperson_id").asc()]
    top = per.orderBy(*order).limit(n)
    ranked = top.select(F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order)).cast("int").alias("rank"),
                        "salesperson_id", "profit")
    return ranked.join(salesperson_names(salespersons), "salesperson_id", "left").select(
        "rank", "salesperson_id", "salesperson_name", "profit")


def return_rate_by_category(fact: DataFrame, dates: DataFrame, products: DataFrame) -> DataFrame:
    """Per (year, product category): lines, returned lines, the return rate, and the
    share of net revenue on returned lines.

    Lines are first summed per (date key, product), so the fact shrinks before
    meeting the two lookups.
    """
    returned = F.col("return_status") == F.lit("Returned")
    pre = fact.groupBy("date_id", "product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(returned).alias("returned"),
        M.net_revenue_sum().alias("n"), F.sum(F.when(returned, M.line_net())).alias("rn"))
    joined = pre.join(date_parts(dates), "date_id", "left").join(product_categories(products), "product_id", "left")
    per = joined.groupBy("year", "category").agg(
        F.sum("lines").alias("lines"), F.sum("returned").alias("returned_lines"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("rn"), F.lit(0)).alias("rn"))
    return per.select(
        "year", "category", F.col("lines").cast("bigint"), F.col("returned_lines").cast("bigint"),
        M.ratio(F.col("returned_lines"), F.col("lines")).alias("return_rate"),
        M.ratio(F.col("rn"), F.col("n")).alias("returned_net_share"))


def payment_method_mix(staging: DataFrame) -> DataFrame:
    """Per cleaned payment method: lines, orders, revenue, net revenue and return rate.

    The payment method is cleaned with the rest of the delivery but kept in no
    warehouse table, so this reads staging. Cleaning leaves no order id on two rows,
    so each id counts as an order, and no ids have to be gathered to compare them.
    """
    returned = F.col("return_status") == F.lit("Returned")
    per = staging.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("lines"), F.count("order_id").alias("orders"), M.revenue_sum().alias("r"),
        M.net_revenue_sum().alias("n"), F.count_if(returned).alias("returned"))
    return per.select(
        "payment_method", F.col("lines").cast("bigint"), F.col("orders").cast("bigint"),
        F.coalesce(F.col("r"), F.lit(0)).cast("double").alias("revenue"),
        F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("net_revenue"),
        M.ratio(F.col("returned"), F.col("lines")).alias("return_rate"))


def salesperson_monthly_rank(fact: DataFrame, dates: DataFrame, salespersons: DataFrame) -> DataFrame:
    """Each salesperson's net revenue and rank per (year, month), and the rank change from
    the previous calendar month (null when they had no sales then). Lines whose date is
    unknown are ranked together under the null month.

    Lines are summed per (date key, salesperson) before the date lookup. The
    rank window is partitioned by month and the change window by salesperson,
    so each holds at most one team or one salesperson's months.
    """
    pre = fact.groupBy("date_id", "salesperson_id").agg(M.net_revenue_sum().alias("n"))
    per = pre.join(date_parts(dates), "date_id", "left").groupBy(
        "year", "month", "salesperson_id").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("net_d"))
    ranked = per.withColumn("rank", F.rank().over(
        Window.partitionBy("year", "month").orderBy(F.col("net_d").desc(), F.col("salesperson_id").asc())))
    idx = F.col("year") * 12 + F.col("month")
    w = Window.partitionBy("salesperson_id").orderBy(idx)
    change = F.when(F.lag(idx).over(w) == idx - 1, F.lag("rank").over(w) - F.col("rank"))
    return ranked.join(salesperson_names(salespersons), "salesperson_id", "left").select(
        "year", "month", "salesperson_id", "salesperson_name", F.col("net_d").cast("double").alias("net_revenue"),
        F.col("rank").cast("int"), change.cast("int").alias("rank_change"))


def delivery_time_by_region(staging: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Days from order to delivery per customer region and order month: lines, mean,
    and approximate median and 90th percentile (rank error 1/accuracy).
    """
    days = F.datediff("delivery_date", "order_date")
    q = F.percentile_approx(days, [0.5, 0.9], accuracy)
    d = F.col("order_date")
    return staging.groupBy("region", F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.avg(days).alias("mean_days"), q.alias("_q")).select(
        "region", "year", "month", F.col("lines").cast("bigint"), "mean_days",
        F.col("_q")[0].cast("int").alias("median_days"), F.col("_q")[1].cast("int").alias("p90_days"))


# ---------------------------------------------------------------- global filters


@dataclass(frozen=True)
class Slice:
    """The dashboard's four global filters; an empty list means 'clear'."""

    years: list[int] = field(default_factory=list)
    categories: list[str] = field(default_factory=list)
    states: list[str] = field(default_factory=list)
    regions: list[str] = field(default_factory=list)


# The slice the registered queries show: two recent years, three categories,
# every state, three regions.
DEFAULT_SLICE = Slice(years=[2023, 2024], categories=["FURNITURE", "ELECTRONICS", "TOYS"],
                      states=[], regions=["NORTH", "SOUTH", "EAST"])


def sliced_sales(fact: DataFrame, dates: DataFrame, products: DataFrame, customers: DataFrame,
                 s: Slice = Slice()) -> DataFrame:
    """Sale lines with year, month, category, state and region, under the global filters.

    OR within a list, AND across lists; null never matches. Each non-empty
    list filters its (small, per-key) lookup before the join, and the join
    then becomes an inner join, so filtered-out keys never reach the shuffle.
    """
    def lookup(df: DataFrame, col: str, values: list):
        return (df.where(F.col(col).isin(values)), "inner") if values else (df, "left")

    d, d_how = lookup(date_parts(dates), "year", s.years)
    p, p_how = lookup(product_categories(products), "category", s.categories)
    g = customer_geography(customers)
    if s.states:
        g = g.where(F.col("state").isin(s.states))
    if s.regions:
        g = g.where(F.col("region").isin(s.regions))
    g_how = "inner" if (s.states or s.regions) else "left"
    lines = fact.join(d, "date_id", d_how).join(p, "product_id", p_how).join(g, "customer_id", g_how)
    return lines.select(*fact.columns, "year", "month", "category", "state", "region")


def kpi_cards_filtered(fact, dates, products, customers, s: Slice = Slice(), cfg=M.DEFAULT) -> DataFrame:
    """The four headline cards over the sliced lines; no line gives 0 revenue and orders."""
    return kpi_cards(sliced_sales(fact, dates, products, customers, s), cfg)


# ---------------------------------------------------------------- queries over a data folder


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, data_dir, f"wh_{n}") for n in names]


def run_net_revenue_by_salesperson(spark: SparkSession, data_dir: str) -> DataFrame:
    return net_revenue_by_salesperson(*_t(spark, data_dir, "fact_sales", "salespersons"))


def run_revenue_vs_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_vs_profit(*_t(spark, data_dir, "fact_sales"))


def run_sales_kpi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_kpi_table(*_t(spark, data_dir, "fact_sales", "salespersons"))


def run_profit_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit_comparison(*_t(spark, data_dir, "fact_sales", "salespersons"))


def run_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_trend(*_t(spark, data_dir, "fact_sales", "dates"))


def run_category_revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_revenue_by_year(*_t(spark, data_dir, "fact_sales", "dates", "products"))


def run_yearly_profit_discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_profit_discount_impact(*_t(spark, data_dir, "fact_sales", "dates"))


def run_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi_cards(*_t(spark, data_dir, "fact_sales"))


def run_customer_revenue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_revenue_orders(*_t(spark, data_dir, "fact_sales", "customers"))


def run_customer_category_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_category_analysis(*_t(spark, data_dir, "fact_sales", "products"))


def run_top_bottom_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_bottom_customers(*_t(spark, data_dir, "fact_sales", "customers"))


def run_discount_vs_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return discount_vs_profit(*_t(spark, data_dir, "fact_sales"))


def run_yearly_discount_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_discount_pct(*_t(spark, data_dir, "fact_sales", "dates"))


def run_discounted_vs_full_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return discounted_vs_full_price(*_t(spark, data_dir, "fact_sales"))


def run_salesperson_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return salesperson_performance(*_t(spark, data_dir, "fact_sales", "salespersons"))


def run_revenue_profit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_profit_ratio(*_t(spark, data_dir, "fact_sales", "salespersons"))


def run_profit_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit_leaderboard(*_t(spark, data_dir, "fact_sales", "salespersons"))


def run_net_revenue_by_state_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return net_revenue_by_state_region(*_t(spark, data_dir, "fact_sales", "customers"))


def run_return_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return return_rate_by_category(*_t(spark, data_dir, "fact_sales", "dates", "products"))


def run_payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_method_mix(staging(spark, data_dir))


def run_salesperson_monthly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return salesperson_monthly_rank(*_t(spark, data_dir, "fact_sales", "dates", "salespersons"))


def run_delivery_time_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_time_by_region(staging(spark, data_dir))


def run_sliced_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sliced_sales(*_t(spark, data_dir, "fact_sales", "dates", "products", "customers"), DEFAULT_SLICE)


def run_kpi_cards_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi_cards_filtered(*_t(spark, data_dir, "fact_sales", "dates", "products", "customers"), DEFAULT_SLICE)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LINES_SQL = """
WITH lines AS (
  SELECT f.*, coalesce(discount, 0) AS disc,
         total_price * (1 - coalesce(discount, 0)) AS net, total_price * coalesce(discount, 0) AS disc_amt
  FROM wh_fact_sales f
),
sp AS (SELECT salesperson_id, min(salesperson_name) AS salesperson_name FROM wh_salespersons GROUP BY 1),
cn AS (SELECT customer_id, min(customer_name) AS customer_name, min(state) AS state, min(region) AS region
       FROM wh_customers GROUP BY 1),
pc AS (SELECT product_id, min(category) AS category FROM wh_products GROUP BY 1),
dp AS (SELECT date_id, min(year) AS year, min(month) AS month FROM wh_dates GROUP BY 1)
"""

_AGG = """coalesce(sum(total_price), 0) AS rev, coalesce(sum(net), 0) AS net_d,
          coalesce(sum(disc_amt), 0) AS disc_d, count(DISTINCT order_id) AS orders"""


def _kpi(expr: str) -> str:
    return {
        "revenue": "rev::DOUBLE AS revenue",
        "net_revenue": "net_d::DOUBLE AS net_revenue",
        "orders": "orders::BIGINT AS orders",
        "aov": "(net_d::DOUBLE / NULLIF(orders, 0)) AS aov",
        "discount_pct": "(disc_d * 100)::DOUBLE / NULLIF(rev::DOUBLE, 0) AS discount_pct",
        "profit": "(net_d - 0.70 * rev)::DOUBLE AS profit",
        "profit_ratio": "(net_d - 0.70 * rev)::DOUBLE / NULLIF(net_d::DOUBLE, 0) AS profit_ratio",
    }[expr]


def _kpis(names: list[str]) -> str:
    return ", ".join(_kpi(n) for n in names)


NET_REVENUE_BY_SALESPERSON_SQL = _LINES_SQL + f"""
, per AS (SELECT salesperson_id, {_AGG} FROM lines GROUP BY 1)
SELECT per.salesperson_id, sp.salesperson_name, net_d::DOUBLE AS net_revenue,
       net_d::DOUBLE / NULLIF((SELECT sum(net_d) FROM per)::DOUBLE, 0) AS share
FROM per LEFT JOIN sp USING (salesperson_id)
"""

REVENUE_VS_PROFIT_SQL = _LINES_SQL + f"""
, t AS (SELECT {_AGG} FROM lines)
SELECT 'revenue' AS measure, rev::DOUBLE AS value FROM t
UNION ALL SELECT 'net_revenue', net_d::DOUBLE FROM t
UNION ALL SELECT 'profit', (net_d - 0.70 * rev)::DOUBLE FROM t
"""

SALES_KPI_TABLE_SQL = _LINES_SQL + f"""
SELECT per.salesperson_id, sp.salesperson_name, false AS is_total, {_kpis(SEVEN_KPIS)}
FROM (SELECT salesperson_id, {_AGG} FROM lines GROUP BY 1) per LEFT JOIN sp USING (salesperson_id)
UNION ALL
SELECT NULL, NULL, true, {_kpis(SEVEN_KPIS)} FROM (SELECT {_AGG} FROM lines)
"""

PROFIT_COMPARISON_SQL = _LINES_SQL + f"""
, per AS (SELECT salesperson_id, (net_d - 0.70 * rev)::DOUBLE AS profit FROM (SELECT salesperson_id, {_AGG} FROM lines GROUP BY 1))
SELECT per.salesperson_id, sp.salesperson_name, profit, avg(profit) OVER () AS team_mean_profit,
       profit - avg(profit) OVER () AS gap
FROM per LEFT JOIN sp USING (salesperson_id)
"""

MONTHLY_TREND_SQL = _LINES_SQL + f"""
SELECT year, month, {_kpis(["revenue", "net_revenue", "orders", "profit"])}
FROM (SELECT dp.year, dp.month, {_AGG} FROM lines LEFT JOIN dp USING (date_id) GROUP BY 1, 2)
"""

CATEGORY_REVENUE_BY_YEAR_SQL = _LINES_SQL + f"""
SELECT year, category, {_kpis(["revenue", "net_revenue"])}
FROM (SELECT dp.year, pc.category, {_AGG} FROM lines LEFT JOIN dp USING (date_id)
      LEFT JOIN pc USING (product_id) GROUP BY 1, 2)
"""

YEARLY_PROFIT_DISCOUNT_IMPACT_SQL = _LINES_SQL + f"""
SELECT year, (rev - 0.70 * rev)::DOUBLE AS profit_before_discount, disc_d::DOUBLE AS discount_given,
       (rev - 0.70 * rev - disc_d)::DOUBLE AS profit
FROM (SELECT dp.year, {_AGG} FROM lines LEFT JOIN dp USING (date_id) GROUP BY 1)
"""

KPI_CARDS_SQL = _LINES_SQL + f"SELECT {_kpis(KPI_CARDS)} FROM (SELECT {_AGG} FROM lines)"

CUSTOMER_REVENUE_ORDERS_SQL = _LINES_SQL + f"""
SELECT per.customer_id, cn.customer_name, {_kpis(["net_revenue", "orders"])}
FROM (SELECT customer_id, {_AGG} FROM lines GROUP BY 1) per LEFT JOIN cn USING (customer_id)
"""

CUSTOMER_CATEGORY_ANALYSIS_SQL = _LINES_SQL + f"""
SELECT customer_id, category, {_kpis(["net_revenue", "orders"])}
FROM (SELECT customer_id, pc.category, {_AGG} FROM lines LEFT JOIN pc USING (product_id) GROUP BY 1, 2)
"""

TOP_BOTTOM_CUSTOMERS_SQL = _LINES_SQL + """
, per AS (SELECT customer_id, sum(net) AS net_d FROM lines WHERE customer_id IS DISTINCT FROM 'Unknown' GROUP BY 1),
ranked AS (
  SELECT 'top' AS side, row_number() OVER (ORDER BY net_d DESC, customer_id ASC) AS rank, customer_id, net_d FROM per
  UNION ALL
  SELECT 'bottom', row_number() OVER (ORDER BY net_d ASC, customer_id ASC), customer_id, net_d FROM per
)
SELECT side, rank::INTEGER AS rank, customer_id, cn.customer_name, net_d::DOUBLE AS net_revenue
FROM ranked LEFT JOIN cn USING (customer_id) WHERE rank <= 10
"""

DISCOUNT_VS_PROFIT_SQL = _LINES_SQL + f"""
SELECT disc::DECIMAL(5,2) AS discount, {_kpis(["net_revenue", "orders", "profit", "profit_ratio"])}
FROM (SELECT disc, {_AGG} FROM lines GROUP BY 1)
"""

YEARLY_DISCOUNT_PCT_SQL = _LINES_SQL + f"""
, y AS (SELECT year, {_kpis(["discount_pct"])} FROM (SELECT dp.year, {_AGG} FROM lines LEFT JOIN dp USING (date_id) GROUP BY 1))
SELECT y.year, y.discount_pct, y.discount_pct - p.discount_pct AS change_pct_points
FROM y LEFT JOIN y p ON p.year = y.year - 1
"""

DISCOUNTED_VS_FULL_PRICE_SQL = _LINES_SQL + f"""
SELECT discounted, {_kpis(["revenue", "net_revenue", "orders", "profit"])}
FROM (SELECT disc > 0 AS discounted, {_AGG} FROM lines GROUP BY 1)
"""

SALESPERSON_PERFORMANCE_SQL = _LINES_SQL + f"""
SELECT per.salesperson_id, sp.salesperson_name, {_kpis(["revenue", "net_revenue", "aov", "profit"])}
FROM (SELECT salesperson_id, {_AGG} FROM lines GROUP BY 1) per LEFT JOIN sp USING (salesperson_id)
"""

REVENUE_PROFIT_RATIO_SQL = _LINES_SQL + f"""
SELECT per.salesperson_id, sp.salesperson_name, {_kpis(["net_revenue", "profit", "profit_ratio"])}
FROM (SELECT salesperson_id, {_AGG} FROM lines GROUP BY 1) per LEFT JOIN sp USING (salesperson_id)
"""

PROFIT_LEADERBOARD_SQL = _LINES_SQL + """
, per AS (SELECT salesperson_id, (sum(net) - 0.70 * sum(total_price))::DOUBLE AS profit FROM lines GROUP BY 1)
SELECT rank::INTEGER AS rank, salesperson_id, salesperson_name, profit FROM (
  SELECT row_number() OVER (ORDER BY profit DESC, salesperson_id ASC) AS rank, per.salesperson_id,
         sp.salesperson_name, profit
  FROM per LEFT JOIN sp USING (salesperson_id)) WHERE rank <= 10
"""

NET_REVENUE_BY_STATE_REGION_SQL = _LINES_SQL + f"""
SELECT state, region, {_kpis(["net_revenue", "orders", "profit"])}
FROM (SELECT cn.state, cn.region, {_AGG} FROM lines LEFT JOIN cn USING (customer_id) GROUP BY 1, 2)
"""

_SLICED_SQL = _LINES_SQL + """
, sliced AS (
  SELECT l.order_id, l.customer_id, l.product_id, l.salesperson_id, l.date_id, l.order_quantity,
         l.total_price, l.discount, l.return_status, dp.year, dp.month, pc.category, cn.state, cn.region,
         l.net, l.disc_amt
  FROM lines l LEFT JOIN dp USING (date_id) LEFT JOIN pc USING (product_id) LEFT JOIN cn USING (customer_id)
  WHERE dp.year IN (2023, 2024) AND pc.category IN ('FURNITURE', 'ELECTRONICS', 'TOYS')
    AND cn.region IN ('NORTH', 'SOUTH', 'EAST')
)
"""

SLICED_SALES_SQL = _SLICED_SQL + "SELECT * EXCLUDE (net, disc_amt) FROM sliced"

KPI_CARDS_FILTERED_SQL = _SLICED_SQL + f"SELECT {_kpis(KPI_CARDS)} FROM (SELECT {_AGG} FROM sliced)"

RETURN_RATE_BY_CATEGORY_SQL = _LINES_SQL + """
SELECT year, category, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE return_status = 'Returned')::BIGINT AS returned_lines,
       (count(*) FILTER (WHERE return_status = 'Returned'))::DOUBLE / count(*) AS return_rate,
       coalesce(sum(net) FILTER (WHERE return_status = 'Returned'), 0)::DOUBLE
         / NULLIF(coalesce(sum(net), 0)::DOUBLE, 0) AS returned_net_share
FROM lines LEFT JOIN dp USING (date_id) LEFT JOIN pc USING (product_id)
GROUP BY year, category
"""

SALESPERSON_MONTHLY_RANK_SQL = _LINES_SQL + """
, per AS (
  SELECT dp.year, dp.month, salesperson_id, coalesce(sum(net), 0) AS net_d
  FROM lines LEFT JOIN dp USING (date_id) GROUP BY 1, 2, 3
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY year, month ORDER BY net_d DESC, salesperson_id ASC) AS rnk FROM per
)
SELECT r.year, r.month, r.salesperson_id, sp.salesperson_name, r.net_d::DOUBLE AS net_revenue,
       r.rnk::INTEGER AS rank, (p.rnk - r.rnk)::INTEGER AS rank_change
FROM ranked r LEFT JOIN sp USING (salesperson_id)
LEFT JOIN ranked p ON p.salesperson_id = r.salesperson_id AND p.year * 12 + p.month = r.year * 12 + r.month - 1
"""

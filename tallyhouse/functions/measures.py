"""The dashboard's measures as aggregate Columns.

Inputs are sale lines with ``order_id``, ``total_price`` (the line amount
before discount) and ``discount`` (a fraction; null counts as no discount).
Sums stay exact decimals until the end and are then returned as doubles.
Ratios with a zero or null divisor are null. Non-additive measures (orders,
average order value, discount share, profit ratio) are recomputed at every
grain, never summed from a finer one.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MeasureConfig:
    """Assumptions behind the measures.

    ``cost_ratio`` is the cost of goods as a share of the gross line amount;
    profit is net revenue less that cost. ``discount_scale`` is the discount that
    means the whole price: 1 for fractions, 100 for percentages.
    ``exclude_returns`` leaves returned lines out. The last two take effect in
    ``counted_lines``.
    """

    cost_ratio: Decimal = Decimal("0.70")
    discount_scale: int = 1
    exclude_returns: bool = False


DEFAULT = MeasureConfig()


def counted_lines(lines: DataFrame, cfg: MeasureConfig = DEFAULT) -> DataFrame:
    """The sale lines that the measures count, with the discount as a fraction.

    Lines without a return status count as kept.
    """
    if cfg.exclude_returns:
        lines = lines.where(~F.col("return_status").eqNullSafe("Returned"))
    if cfg.discount_scale != 1:
        lines = lines.withColumn("discount", (F.col("discount") / cfg.discount_scale).cast("decimal(9,6)"))
    return lines


def _discount() -> Column:
    return F.coalesce(F.col("discount"), F.lit(Decimal("0.00")).cast("decimal(5,2)"))


def line_net() -> Column:
    """Net amount of one line: total_price * (1 - discount), exact decimal."""
    return F.col("total_price") * (F.lit(1) - _discount())


def line_discount() -> Column:
    """Discount amount of one line: total_price * discount, exact decimal."""
    return F.col("total_price") * _discount()


def revenue_sum() -> Column:
    return F.sum("total_price")


def net_revenue_sum() -> Column:
    return F.sum(line_net())


def discount_sum() -> Column:
    return F.sum(line_discount())


def order_count() -> Column:
    """Distinct non-null order ids."""
    return F.count_distinct(F.col("order_id"))


def profit_of(net: Column, revenue: Column, cfg: MeasureConfig = DEFAULT) -> Column:
    return net - F.lit(cfg.cost_ratio) * revenue


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; null when the divisor is zero or null."""
    d = denominator.cast("double")
    return F.when(d != 0, numerator.cast("double") / d)


def base_sums(prefix: str = "") -> list[Column]:
    """Exact decimal sums every report builds on, plus the distinct order count."""
    return [
        revenue_sum().alias(f"{prefix}revenue_d"),
        net_revenue_sum().alias(f"{prefix}net_d"),
        discount_sum().alias(f"{prefix}discount_d"),
        order_count().alias(f"{prefix}orders"),
    ]


def finish(cfg: MeasureConfig = DEFAULT) -> dict[str, Column]:
    """All seven measures from the columns that ``base_sums`` produces."""
    revenue_d = F.coalesce(F.col("revenue_d"), F.lit(0))
    net_d = F.coalesce(F.col("net_d"), F.lit(0))
    profit_d = profit_of(net_d, revenue_d, cfg)
    return {
        "revenue": revenue_d.cast("double"),
        "net_revenue": net_d.cast("double"),
        "orders": F.col("orders").cast("bigint"),
        "aov": ratio(net_d, F.col("orders")),
        "discount_pct": ratio(F.coalesce(F.col("discount_d"), F.lit(0)) * 100, revenue_d),
        "profit": profit_d.cast("double"),
        "profit_ratio": ratio(profit_d, net_d),
    }

"""The measures' options on planted lines."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tallyhouse.functions import measures as M
from tallyhouse.plans import reports

# Order, price, discount in percent, status.
LINES = [("O1", "100.00", "25.00", "Returned"), ("O2", "200.00", "7.50", "Not Returned"), ("O2", "50.00", None, None)]


@pytest.mark.parametrize("exclude,revenue,net,orders", [(False, 350.0, 310.0, 2), (True, 250.0, 235.0, 1)])
def test_percentages_and_returns(spark, exclude, revenue, net, orders):
    rows = [(o, Decimal(p), None if d is None else Decimal(d), s) for o, p, d, s in LINES]
    lines = spark.createDataFrame(rows, "order_id string, total_price decimal(12,2), discount decimal(5,2), return_status string")
    cfg = M.MeasureConfig(cost_ratio=Decimal("0.50"), discount_scale=100, exclude_returns=exclude)
    found = reports.measures_by(M.counted_lines(lines, cfg), [], ["revenue", "net_revenue", "orders", "profit", "discount_pct"], cfg)
    r = found.first()
    assert (r.revenue, r.net_revenue, r.orders, r.profit) == (revenue, net, orders, net - revenue / 2)
    assert r.discount_pct == pytest.approx(100 * (revenue - net) / revenue)


def test_defaults_leave_lines_alone(spark):
    lines = spark.createDataFrame([("Returned", Decimal("0.10"))], "return_status string, discount decimal(5,2)")
    assert M.counted_lines(lines).collect() == lines.collect()

"""Product margins, discount uplift and placeholder products against reference SQL."""

from __future__ import annotations

import pytest

from tallyhouse.plans import margins as G
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    (G.run_product_profitability, G.PRODUCT_PROFITABILITY_SQL),
    (G.run_discount_uplift, G.DISCOUNT_UPLIFT_SQL),
    (G.run_add_placeholder_products, G.ADD_PLACEHOLDER_PRODUCTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    got = job(spark, data_dir)
    assert got.columns == [c[0] for c in con.execute(sql).description]
    assert_same(got, con, sql)

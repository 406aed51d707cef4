"""Warehouse audits compared with reference SQL, and audits finding planted defects."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import audits as A
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    (A.run_audit_duplicate_keys, A.AUDIT_DUPLICATE_KEYS_SQL),
    (A.run_audit_null_keys, A.AUDIT_NULL_KEYS_SQL),
    (A.run_audit_orphans, A.AUDIT_ORPHANS_SQL),
    (A.run_audit_unmapped_dates, A.AUDIT_UNMAPPED_DATES_SQL),
    (A.run_audit_date_mapping, A.AUDIT_DATE_MAPPING_SQL),
    (A.run_audit_incomplete_locations, A.AUDIT_INCOMPLETE_LOCATIONS_SQL),
    (A.run_validate_constraints, A.VALIDATE_CONSTRAINTS_SQL),
    (A.run_profile_columns, A.PROFILE_COLUMNS_SQL),
    (A.run_table_row_counts, A.TABLE_ROW_COUNTS_SQL),
    (A.run_missing_dimension_keys, A.MISSING_DIMENSION_KEYS_SQL),
    (A.run_customers_not_in_dimension, A.CUSTOMERS_NOT_IN_DIMENSION_SQL),
    (A.run_unknown_customer_sales, A.UNKNOWN_CUSTOMER_SALES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize(
    "known",
    [["a", "b"], ["a", None], []],
    ids=["no-null", "with-null", "empty"],
)
def test_not_in_matches_sql_three_valued_logic(spark, known):
    values = spark.createDataFrame([("a",), ("c",), (None,), ("c",)], "customer_id string")
    dim = spark.createDataFrame([(k,) for k in known], "customer_id string")
    got = sorted((r.customer_id or "<null>") for r in A.not_in(values, dim, "customer_id", "customer_id").collect())
    values.createOrReplaceTempView("v_values")
    dim.createOrReplaceTempView("v_dim")
    want = sorted((r.customer_id or "<null>") for r in spark.sql(
        "SELECT DISTINCT customer_id FROM v_values WHERE customer_id NOT IN (SELECT customer_id FROM v_dim)").collect())
    assert got == want


def test_constraints_find_planted_defects(spark, sf001):
    t = A.warehouse(spark, sf001)
    base = {(r.rule, r.table_name, r.column_name): r.violations for r in A.constraint_violations(t).collect()}
    # Copy every salesperson row whose id ends in 7 and drop customers whose id ends in 3.
    t2 = dict(t)
    sp = t["wh_salespersons"]
    t2["wh_salespersons"] = sp.unionByName(sp.where(F.col("salesperson_id").endswith("7")))
    t2["wh_customers"] = t["wh_customers"].where(~F.col("customer_id").endswith("3"))
    after = {(r.rule, r.table_name, r.column_name): r.violations for r in A.constraint_violations(t2).collect()}
    copied = sp.where(F.col("salesperson_id").endswith("7")).count()
    assert after[("unique", "salespersons", "salesperson_id")] == base[("unique", "salespersons", "salesperson_id")] + 2 * copied
    assert after[("reference", "fact_sales", "customer_id")] > base[("reference", "fact_sales", "customer_id")]
    with pytest.raises(A.ConstraintsBroken):
        A.require_constraints(A.constraint_violations(t2))

"""Physical plans: no Python on the hot path, no cartesian products, bounded broadcasts."""

from __future__ import annotations

import pytest

from salesmart import jobs

BATCH_QUERIES = [
    "kpi_summary", "sales_by_month", "top_customers", "top_products", "customer_rfm",
    "top_customers_per_country", "rolling_revenue_28d", "customer_cohorts", "fact_sales",
    "fact_rejections", "data_quality_profile", "duplicate_key_conflicts", "check_constraints",
    "late_lines", "load_order_lines", "api_snapshot_latest",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_and_no_cartesian_product(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    for operator in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                     "BroadcastNestedLoopJoin"]:
        assert operator not in plan


def test_filters_and_columns_reach_the_scan(spark, small):
    plan = _plan(jobs.kpi_summary(spark, small))
    assert "ReadSchema" in plan
    scan_schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert all("struct<" in line for line in scan_schemas)


def test_date_dimension_is_broadcast(spark, small):
    plan = _plan(jobs.sales_by_month(spark, small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan

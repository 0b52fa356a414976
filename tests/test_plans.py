"""Physical plans: no Python UDFs, no Cartesian products or nested-loop joins."""

from __future__ import annotations

import pytest

from pricewise.plans import jobs

CHEAP_JOBS = [
    "raw_table_row_counts", "build_master_dataset", "build_feature_dataset", "price_with_observed_demand",
    "clean_sales_transactions", "clean_product_catalog", "clean_price_elasticity", "fill_missing_features",
    "unmatched_sales_report", "join_key_conflicts", "product_event_dimension", "forecast_price_recommendations",
    "price_rule_branch_summary", "below_cost_recommendations", "competitor_price_adjustment",
    "revenue_maximizing_price", "train_test_split", "dashboard_kpis", "live_feed_records", "dashboard_live_table",
    "demand_trend", "elasticity_histogram", "inventory_risk_breakdown", "product_listing", "message_reject_summary",
    "event_feature_enrichment", "publish_sales_as_events", "dedupe_live_price_log", "latest_live_price_per_product",
    "message_delivery_lag", "late_sales_loads",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


@pytest.mark.parametrize("name", CHEAP_JOBS)
def test_plan_has_no_python_udf_or_cartesian(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]

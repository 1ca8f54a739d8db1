"""Plan shapes: filters and columns reach the scan, top-N avoids a full sort, no Python runs."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerlens import jobs
from ledgerlens.plans import reports as R
from ledgerlens.sources.tables import load_shop


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


REPORTS = ["top_products_by_revenue", "top_categories_by_revenue", "frequent_users", "big_spenders",
           "category_stats", "order_summary", "customer_lifetime_summary", "monthly_revenue_by_category",
           "orphan_counts", "stored_table_violations", "reconcile_order_totals", "top_products_per_category"]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_evaluation(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_status_filter_and_columns_reach_the_scan(spark, sf001):
    text = plan(jobs.top_products_by_revenue(spark, sf001))
    assert "Not(EqualTo(status,cancelled))" in text
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,subtotal:decimal(12,2)>" in text
    assert "TakeOrderedAndProject" in text


def test_lookback_filter_is_a_pushed_constant(spark, sf001):
    text = plan(jobs.inactive_users_90d(spark, sf001))
    assert "GreaterThanOrEqual(created_at,2025-10-23T00:00)" in text


def test_top_per_category_limits_before_the_shuffle(spark, sf001):
    text = plan(jobs.top_products_per_category(spark, sf001))
    assert "WindowGroupLimit" in text


def test_results_do_not_depend_on_partitioning(spark, sf001):
    shop = load_shop(spark, sf001)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = [tuple(r) for r in R.monthly_revenue_by_category(shop).collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "16")
        many = [tuple(r) for r in R.monthly_revenue_by_category(shop).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_lines_are_joined_to_orders_in_partitions_that_stay_apart(spark, sf001):
    """Merged partitions would be sorted and added up as one, in the memory of one task."""
    assert "REPARTITION_BY_NUM" in plan(jobs.monthly_revenue_by_category(spark, sf001))

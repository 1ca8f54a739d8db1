"""Reports and controls on the hand-worked seed, boundary orders and mini tables."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

import seed
from ledgerlens.functions.money import rounded_quotient
from ledgerlens.plans.audit import as_one_table, shop_audit
from ledgerlens.plans import controls as C
from ledgerlens.plans import reports as R


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def shop(spark):
    return seed.seed_shop(spark)


@pytest.fixture(scope="module")
def edge(spark):
    return seed.boundary_shop(spark)


def test_top_products_by_revenue(shop):
    got = [(r.product_id, r.revenue) for r in R.top_products_by_revenue(shop).collect()]
    assert got == [(1, D("2599.98")), (12, D("249.99")), (3, D("89.99")), (5, D("59.99")), (7, D("49.99"))]


def test_frequent_users_and_drill_down_are_empty(shop):
    assert R.frequent_users(shop).count() == 0
    assert C.drill_down_frequent_user(shop).count() == 0


def test_inactive_users(shop):
    assert [r.user_id for r in R.inactive_users(shop, 90).collect()] == [6]
    assert [r.user_id for r in R.inactive_users(shop, 60).collect()] == [6]
    assert [r.user_id for r in R.users_without_orders(shop).collect()] == [6]
    later = [r.user_id for r in R.inactive_users(shop, 90, as_of="2026-06-01").collect()]
    assert later == [1, 2, 3, 4, 5, 6]


def test_top_categories(shop):
    got = [(r.category_id, r.revenue) for r in R.top_categories_by_revenue(shop).collect()]
    assert got == [(1, D("2779.95")), (3, D("284.98")), (2, D("39.98"))]
    everything = {r.category_id: r.revenue for r in R.top_categories_by_revenue(shop, statuses="all").collect()}
    assert everything[2] == D("129.96")


def test_big_spenders(shop):
    got = [(r.user_id, r.order_count, r.spend) for r in R.big_spenders(shop).collect()]
    assert got == [(1, 1, D("1389.97")), (5, 1, D("1299.99"))]


def test_product_catalog(shop):
    codes = [r.code for r in R.product_catalog(shop).collect()]
    assert [int(code[2:]) for code in codes] == [2, 5, 3, 16, 1, 4, 15, 11, 14, 13]


def test_order_summary(shop):
    got = [(r.order_id, r.line_count, r.units) for r in C.order_summary(shop).collect()]
    assert got == [(1, 3, 3), (2, 2, 3), (3, 2, 2), (4, 2, 2), (5, 1, 1)]


def test_category_stats_rounds_half_up(shop):
    got = [(r.category_id, r.product_count, r.avg_price, r.stock) for r in R.category_stats(shop).collect()]
    assert got == [(1, 6, D("313.33"), 455), (2, 5, D("38.99"), 1250), (3, 5, D("74.99"), 485),
                   (4, 0, None, None), (5, 0, None, None)]


def test_sales_by_status_rounds_half_up(shop):
    got = [tuple(r) for r in R.sales_by_status(shop).collect()]
    assert got == [("paid", 2, D("1584.97"), D("792.49")), ("delivered", 1, D("1389.97"), D("1389.97")),
                   ("pending", 1, D("99.98"), D("99.98")), ("shipped", 1, D("69.98"), D("69.98"))]


def test_top_products_by_units(shop):
    got = [(r.product_id, r.units, r.revenue) for r in R.top_products_by_units(shop).collect()]
    assert got == [(1, 2, D("2599.98")), (6, 2, D("39.98")), (2, 1, D("29.99")), (3, 1, D("89.99")),
                   (5, 1, D("59.99"))]


def test_top_customers_by_spend(shop):
    got = [(r.user_id, r.order_count, r.spend) for r in R.top_customers_by_spend(shop).collect()]
    assert got == [(1, 1, D("1389.97")), (5, 1, D("1299.99")), (3, 1, D("284.98")), (4, 1, D("99.98")),
                   (2, 1, D("69.98"))]


def test_sales_and_order_counts(shop):
    assert [(r.product_id, r.sale_count) for r in R.top_products_by_sales(shop).collect()] == [
        (1, 2), (2, 1), (3, 1), (5, 1), (6, 1)]
    assert [(r.user_id, r.order_count) for r in R.top_customers_by_orders(shop).collect()] == [
        (1, 1), (2, 1), (3, 1), (4, 1), (5, 1)]
    assert [r.product_id for r in R.frequent_products(shop, more_than=1).collect()] == [1]


def test_unsold_products(shop):
    assert [r.product_id for r in R.unsold_products(shop).collect()] == [4, 9, 10, 13, 14, 15, 16]


def test_cohorts(shop):
    assert rows(R.first_purchase_cohorts(shop)) == [(dt.date(2026, 1, 1), 5)]
    assert rows(R.signup_cohorts(shop)) == [(dt.date(2026, 1, 1), 6)]


def test_above_average_spenders(shop):
    got = [(r.user_id, r.global_avg) for r in R.above_average_spenders(shop).collect()]
    assert got == [(1, D("628.98")), (5, D("628.98"))]


def test_counts_and_row_counts(shop):
    assert sorted(rows(C.table_counts(shop))) == [("shop_categories", 5), ("shop_order_lines", 10),
                                                  ("shop_orders", 5), ("shop_products", 16), ("shop_users", 6)]
    assert dict(rows(C.report_row_counts(C.first_reports(shop)))) == {
        "top_products_by_revenue": 5, "frequent_users": 0, "inactive_users_90d": 1,
        "top_categories_by_revenue": 3, "big_spenders": 2}


def test_recomputes_agree(shop):
    assert rows(C.recompute_top_product(shop)) == [(1, D("2599.98"), D("2599.98"), True)]
    assert rows(C.recompute_top_category(shop)) == [(1, D("2779.95"), D("2779.95"), True)]
    assert all(r.ok for r in C.recompute_product_revenue_all(shop).collect())


def test_single_case_controls(shop):
    assert rows(C.inactive_user_history(shop)) == [(6, 0, 0)]
    assert rows(C.spot_check_user_spend(shop.orders, user_id=5)) == [(5, 1, D("1299.99"))]
    assert rows(C.spot_check_user_spend(shop.orders, user_id=6)) == []
    assert rows(C.inactive_user_verdict(shop)) == [(6, 0, C.VERDICT_INACTIVE)]


def test_orphans_and_edges(shop):
    assert all(n == 0 for _, n in rows(C.orphan_counts(shop)))
    assert len(rows(C.orphan_counts(shop))) == 4
    assert dict(rows(C.edge_value_counts(shop.products))) == {"zero_price": 1, "zero_stock": 1}


def test_reconcile_and_fanout(shop):
    got = [(r.order_id, r.difference, r.ok) for r in C.reconcile_order_totals(shop).collect()]
    assert got == [(1, D("-30.00"), False), (2, D("-29.99"), False), (3, D("0.00"), True),
                   (4, D("10.00"), False), (5, D("0.00"), True)]
    assert rows(C.join_fanout(shop.orders, shop.order_items, "order_id")) == [(10, 5, True)]


def test_grain_checks_pass(shop):
    assert all(r.ok for r in C.report_grain_checks(C.grain_keys(shop)).collect())


# -- controls must be able to fail ---------------------------------------------


def test_grain_check_fails_on_duplicated_rows(spark, shop):
    doubled = R.top_products_by_revenue(shop).unionByName(R.top_products_by_revenue(shop).limit(1))
    (row,) = C.report_grain_checks({"broken": (doubled, ("product_id",))}).collect()
    assert (row.row_count, row.key_count, row.ok) == (6, 5, False)


def test_recompute_fails_on_a_corrupted_report(spark, shop):
    from pyspark.sql import functions as F
    report = R.top_products_by_revenue(shop)
    inflated = report.withColumn("revenue", F.col("revenue") + F.lit(1).cast("decimal(22,2)"))
    (row,) = C.recompute_top_product(shop, report=inflated).collect()
    assert (row.product_id, row.reported, row.recomputed, row.ok) == (1, D("2600.98"), D("2599.98"), False)
    cats = R.top_categories_by_revenue(shop).withColumn("revenue", F.lit(None).cast("decimal(22,2)"))
    assert C.recompute_top_category(shop, report=cats).first().ok is False


def test_reconcile_flags_a_changed_line(spark, shop):
    from pyspark.sql import functions as F
    fixed = shop._replace(orders=shop.orders.withColumn(
        "total", F.when(F.col("id") == 1, F.lit("1419.97").cast("decimal(12,2)")).otherwise(F.col("total"))))
    ok = {r.order_id: r.ok for r in C.reconcile_order_totals(fixed).collect()}
    assert ok == {1: True, 2: False, 3: True, 4: False, 5: True}


def test_inactivity_controls_catch_an_active_user(spark, shop):
    # A wrong report that calls user 1 inactive; user 1 ordered at load time.
    wrong = R.inactive_users(shop, 60).unionByName(
        shop.users.where("id = 1").selectExpr("id AS user_id", "name AS user_name", "email"))
    assert rows(C.inactive_user_verdict(shop, report=wrong)) == [(1, 1, C.VERDICT_ACTIVE)]
    assert rows(C.inactive_user_history(shop, report=wrong)) == [(1, 1, 1)]


# -- boundary orders --------------------------------------------------------------


def test_boundary_reports(edge):
    assert [(r.product_id, r.revenue) for r in R.top_products_by_revenue(edge).collect()] == [
        (2, D("200.00")), (6, D("100.00"))]
    assert [(r.user_id, r.order_count) for r in R.frequent_users(edge).collect()] == [(1, 3)]
    assert [r.user_id for r in R.inactive_users(edge, 90).collect()] == [3, 5, 6]
    assert [r.user_id for r in R.inactive_users(edge, 60).collect()] == [2, 3, 5, 6]
    assert [(r.category_id, r.revenue) for r in R.top_categories_by_revenue(edge).collect()] == [(1, D("200.00"))]
    assert [(r.user_id, r.order_count, r.spend) for r in R.big_spenders(edge).collect()] == [(2, 2, D("500.01"))]
    summary = {r.order_id: (r.line_count, r.units) for r in C.order_summary(edge).collect()}
    assert summary[2] == (0, None)
    assert [(r.user_id, r.order_count, r.spend) for r in R.top_customers_by_spend(edge).collect()] == [
        (2, 3, D("1400.01")), (4, 1, D("700.00")), (1, 3, D("500.00")), (3, 1, D("50.00")), (5, 1, D("10.00"))]
    assert [r.order_id for r in C.drill_down_frequent_user(edge).collect()] == [3, 2, 1]
    assert rows(C.inactive_user_history(edge)) == [(3, 0, 1)]


def test_products_sharing_a_name_stay_separate(spark, shop):
    renamed = shop._replace(products=shop.products.replace("Basil", "Red canoe", "name"))
    got = [(r.product_id, r.product_name, r.units) for r in R.top_products_by_units(renamed).collect()]
    assert got[:2] == [(1, "Red canoe", 2), (6, "Red canoe", 2)]


def test_empty_tables(spark, shop):
    empty = shop._replace(orders=shop.orders.limit(0), order_items=shop.order_items.limit(0))
    assert R.top_products_by_revenue(empty).count() == 0
    assert R.category_stats(empty).count() == 5
    assert dict(rows(C.table_counts(empty)))["shop_orders"] == 0
    assert rows(C.join_fanout(empty.orders, empty.order_items, "order_id")) == [(0, 0, False)]
    assert rows(C.recompute_top_product(empty)) == []
    assert len(rows(R.inactive_users(empty))) == 6


# -- mini tables ------------------------------------------------------------------


def test_order_metrics_by_customer_on_mini_tables(spark):
    a = rows(R.order_metrics(seed.mini_table(spark, "A"), by=("user_id",)))
    assert a == [("A", 3, D("410.00"), D("136.67")), ("B", 2, D("200.00"), D("100.00")),
                 ("C", 1, D("300.00"), D("300.00"))]
    b = rows(R.order_metrics(seed.mini_table(spark, "B"), by=("user_id",)))
    assert b == [("A", 3, D("65.50"), D("21.83")), ("B", 2, D("70.00"), D("35.00")),
                 ("C", 1, D("20.00"), D("20.00"))]


def test_order_metrics_by_day_filters_before_grouping(spark):
    got = rows(R.order_metrics(seed.mini_table(spark, "A"), by=("order_day",), start="2026-01-03",
                               end="2026-01-05"))
    assert got == [(dt.date(2026, 1, 3), 2, D("180.00"), D("90.00")), (dt.date(2026, 1, 4), 1, D("300.00"),
                   D("300.00")), (dt.date(2026, 1, 5), 1, D("120.00"), D("120.00"))]


def test_qualifying_customers_on_mini_table(spark):
    t = seed.mini_table(spark, "A")
    assert [r.user_id for r in R.qualifying_customers(t, 2, None).collect()] == ["A", "B"]
    assert [r.user_id for r in R.qualifying_customers(t, None, "200").collect()] == ["A", "C"]
    assert [r.user_id for r in R.qualifying_customers(t, 2, "200").collect()] == ["A", "B", "C"]


def test_user_spend_reconciliation_on_boundary_orders(edge):
    # Cancelled orders 6 and 8 are out of scope; orders without lines count 0.00 of line revenue.
    got = [tuple(r) for r in C.user_spend_reconciliation(edge).collect()]
    assert got == [(1, 3, D("500.00"), D("300.00"), D("200.00"), 1),
                   (2, 2, D("500.01"), D("0.00"), D("500.01"), 2),
                   (3, 1, D("50.00"), D("0.00"), D("50.00"), 1),
                   (5, 1, D("10.00"), D("0.00"), D("10.00"), 1)]
    everything = {r.user_id: r.order_count for r in C.user_spend_reconciliation(edge, statuses="all").collect()}
    assert everything == {1: 3, 2: 3, 3: 1, 4: 1, 5: 1}


def test_means_round_once(spark):
    """10000.00 over 2,000,001 values is just below half a cent; a quotient cut to some places rounds up."""
    sums = spark.createDataFrame([(D("10000.00"), 2_000_001), (D("0.01"), 2), (D("-0.01"), 2), (D("1.00"), 3), (None, 0)],
                                 "total decimal(22,2), n bigint")
    got = [r[0] for r in sums.select(rounded_quotient(F.col("total"), F.col("n"))).collect()]
    assert got == [D("0.00"), D("0.01"), D("-0.01"), D("0.33"), None]


def test_emails_clash_by_simple_lower_case(spark):
    users = spark.createDataFrame([(1, "ΑΣ@x.test"), (2, "ασ@x.test "), (3, "İ@x.test"), (4, "i@x.test")],
                                  "id bigint, email string")
    assert [r.users for r in C.user_email_clashes(users).collect()] == [2, 2]


def test_shop_audit(shop):
    results = shop_audit(shop)
    assert list(results) == ["table_counts", "product_catalog", "order_summary", "category_stats", "sales_by_status",
                             "top_products_by_units", "top_customers_by_spend", "orphan_counts", "edge_value_counts",
                             "preview_users", "preview_products"]
    joined = as_one_table(results).collect()
    counts = {name: sum(r.result_set == name for r in joined) for name in results}
    assert (counts["table_counts"], counts["product_catalog"], counts["order_summary"]) == (5, 10, 5)
    assert (counts["orphan_counts"], counts["preview_users"]) == (4, 5)
    without_lines = shop._replace(order_items=shop.order_items.limit(0))
    rows_ = as_one_table({"orders": C.order_summary(without_lines)}).collect()
    assert all(json.loads(r.row)["units"] is None for r in rows_)

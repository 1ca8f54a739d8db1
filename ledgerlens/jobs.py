"""Runnable jobs: each reads a snapshot folder and returns one result DataFrame.

Every job has the signature ``job(spark, root) -> DataFrame`` where ``root``
is the folder holding the shop's Parquet tables.  Jobs use the documented
default parameters of their report; call the functions in
``ledgerlens.plans`` directly for other parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import deletes as D
from ledgerlens.plans import arrivals as AR
from ledgerlens.plans import audit as A
from ledgerlens.plans import baskets as B
from ledgerlens.plans import controls as C
from ledgerlens.plans import customers as CU
from ledgerlens.plans import history as H
from ledgerlens.plans import intake as I
from ledgerlens.plans import nightly as N
from ledgerlens.plans import quality as Q
from ledgerlens.plans import repair as P
from ledgerlens.plans import reports as R
from ledgerlens.plans import sales_summary as SS
from ledgerlens.session import fresh_workspace
from ledgerlens.sources import storage as S
from ledgerlens.sources import versions as V
from ledgerlens.sources.schemas import STORED_SPECS
from ledgerlens.sources.tables import load_shop, read_table, table_path
from ledgerlens.streaming import late_orders as LT
from ledgerlens.streaming import order_intake as ST
from ledgerlens.streaming import order_status as OS


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return R.top_products_by_revenue(load_shop(spark, root))


def top_products_by_units(spark: SparkSession, root: str) -> DataFrame:
    return R.top_products_by_units(load_shop(spark, root))


def top_products_by_sales(spark: SparkSession, root: str) -> DataFrame:
    return R.top_products_by_sales(load_shop(spark, root))


def frequent_products(spark: SparkSession, root: str) -> DataFrame:
    return R.frequent_products(load_shop(spark, root))


def unsold_products(spark: SparkSession, root: str) -> DataFrame:
    return R.unsold_products(load_shop(spark, root))


def product_catalog_page(spark: SparkSession, root: str) -> DataFrame:
    return R.product_catalog(load_shop(spark, root))


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    return R.top_products_per_category(load_shop(spark, root))


def off_catalog_price_lines(spark: SparkSession, root: str) -> DataFrame:
    return R.off_catalog_price_lines(load_shop(spark, root))


def top_categories_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return R.top_categories_by_revenue(load_shop(spark, root))


def category_stats(spark: SparkSession, root: str) -> DataFrame:
    return R.category_stats(load_shop(spark, root))


def category_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return R.category_revenue_share(load_shop(spark, root))


def monthly_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    return R.monthly_revenue_by_category(load_shop(spark, root))


def frequent_users(spark: SparkSession, root: str) -> DataFrame:
    return R.frequent_users(load_shop(spark, root))


def inactive_users_90d(spark: SparkSession, root: str) -> DataFrame:
    return R.inactive_users(load_shop(spark, root), days=90)


def inactive_users_60d(spark: SparkSession, root: str) -> DataFrame:
    return R.inactive_users(load_shop(spark, root), days=60)


def users_without_orders(spark: SparkSession, root: str) -> DataFrame:
    return R.users_without_orders(load_shop(spark, root))


def big_spenders(spark: SparkSession, root: str) -> DataFrame:
    return R.big_spenders(load_shop(spark, root))


def top_customers_by_spend(spark: SparkSession, root: str) -> DataFrame:
    return R.top_customers_by_spend(load_shop(spark, root))


def top_customers_by_orders(spark: SparkSession, root: str) -> DataFrame:
    return R.top_customers_by_orders(load_shop(spark, root))


def above_average_spenders(spark: SparkSession, root: str) -> DataFrame:
    return R.above_average_spenders(load_shop(spark, root))


def customer_lifetime_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.customer_lifetime_summary(load_shop(spark, root))


def first_purchase_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return R.first_purchase_cohorts(load_shop(spark, root))


def signup_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return R.signup_cohorts(load_shop(spark, root))


def repeat_buyer_rate_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    return R.repeat_buyer_rate_by_cohort(load_shop(spark, root))


def order_metrics_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return R.order_metrics(load_shop(spark, root).orders, by=("user_id",))


def order_metrics_by_day(spark: SparkSession, root: str) -> DataFrame:
    return R.order_metrics(load_shop(spark, root).orders, by=("order_day",), start="2025-01-01", end="2025-12-31")


def order_metrics_by_customer_day(spark: SparkSession, root: str) -> DataFrame:
    return R.order_metrics(load_shop(spark, root).orders, by=("user_id", "order_day"))


def qualifying_customers(spark: SparkSession, root: str) -> DataFrame:
    return R.qualifying_customers(load_shop(spark, root).orders)


def sales_by_status(spark: SparkSession, root: str) -> DataFrame:
    return R.sales_by_status(load_shop(spark, root))


def status_counts_by_month(spark: SparkSession, root: str) -> DataFrame:
    return R.status_counts_by_month(load_shop(spark, root))


def approx_distinct_buyers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_distinct_buyers_by_month(load_shop(spark, root))


# ---------------------------------------------------------------------------
# Controls


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    return C.table_counts(load_shop(spark, root))


def report_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return C.report_row_counts(C.first_reports(load_shop(spark, root)))


def recompute_top_product(spark: SparkSession, root: str) -> DataFrame:
    return C.recompute_top_product(load_shop(spark, root))


def recompute_top_category(spark: SparkSession, root: str) -> DataFrame:
    return C.recompute_top_category(load_shop(spark, root))


def recompute_product_revenue_all(spark: SparkSession, root: str) -> DataFrame:
    return C.recompute_product_revenue_all(load_shop(spark, root))


def drill_down_frequent_user(spark: SparkSession, root: str) -> DataFrame:
    return C.drill_down_frequent_user(load_shop(spark, root))


def inactive_user_history(spark: SparkSession, root: str) -> DataFrame:
    return C.inactive_user_history(load_shop(spark, root))


def inactive_user_verdict(spark: SparkSession, root: str) -> DataFrame:
    return C.inactive_user_verdict(load_shop(spark, root))


def spot_check_user_spend(spark: SparkSession, root: str) -> DataFrame:
    return C.spot_check_user_spend(load_shop(spark, root).orders, user_id=42)


def orphan_counts(spark: SparkSession, root: str) -> DataFrame:
    return C.orphan_counts(load_shop(spark, root))


def edge_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return C.edge_value_counts(load_shop(spark, root).products)


def preview_users(spark: SparkSession, root: str) -> DataFrame:
    return C.preview(load_shop(spark, root).users, ["id", "email", "name", "active"])


def preview_products(spark: SparkSession, root: str) -> DataFrame:
    return C.preview(load_shop(spark, root).products, ["id", "code", "name", "price", "stock"])


def order_summary(spark: SparkSession, root: str) -> DataFrame:
    return C.order_summary(load_shop(spark, root))


def reconcile_order_totals(spark: SparkSession, root: str) -> DataFrame:
    return C.reconcile_order_totals(load_shop(spark, root))


def reconcile_mismatch_by_month(spark: SparkSession, root: str) -> DataFrame:
    return C.reconcile_mismatch_by_month(load_shop(spark, root))


def join_fanout(spark: SparkSession, root: str) -> DataFrame:
    shop = load_shop(spark, root)
    return C.join_fanout(shop.orders, shop.order_items, "order_id")


def report_grain_checks(spark: SparkSession, root: str) -> DataFrame:
    return C.report_grain_checks(C.grain_keys(load_shop(spark, root)))


def user_email_clashes(spark: SparkSession, root: str) -> DataFrame:
    return C.user_email_clashes(load_shop(spark, root).users)


# ---------------------------------------------------------------------------
# Data quality


def stored_table_violations(spark: SparkSession, root: str) -> DataFrame:
    return Q.stored_table_violations(load_shop(spark, root))


def check_table_schemas(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_table_schemas(spark, root)


def repair_shop_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write the stored tables without the rows that break a rule, and list the removed rows."""
    return P.repair(load_shop(spark, root), fresh_workspace(spark, "repair")).orderBy("table_name", "row_id")


# ---------------------------------------------------------------------------
# Intake loads (each run writes into a fresh folder under the shared checkpoint root)


def _single_load(spark: SparkSession, root: str, table: str) -> DataFrame:
    shop = load_shop(spark, root)
    intake = I.read_intake(spark, root)
    loaders = {"users": I.load_users, "products": I.load_products, "orders": I.load_orders,
               "order_items": I.load_lines}
    workspace = fresh_workspace(spark, f"load-{table}")
    I.run_loads({table: loaders[table](intake[table], shop)}, workspace)
    return I.committed_outcomes(spark, workspace, [table]).drop("table_name").orderBy("batch_id")


def load_user_intake(spark: SparkSession, root: str) -> DataFrame:
    return _single_load(spark, root, "users")


def load_product_intake(spark: SparkSession, root: str) -> DataFrame:
    return _single_load(spark, root, "products")


def load_order_intake(spark: SparkSession, root: str) -> DataFrame:
    return _single_load(spark, root, "orders")


def load_line_intake(spark: SparkSession, root: str) -> DataFrame:
    return _single_load(spark, root, "order_items")


def load_all_intake(spark: SparkSession, root: str) -> DataFrame:
    shop = load_shop(spark, root)
    workspace = fresh_workspace(spark, "load-all")
    I.run_chain(I.read_intake(spark, root), shop, workspace)
    I.table_totals(shop, workspace).write.parquet(f"{workspace}/report/table_totals")
    return I.committed_outcomes(spark, workspace).orderBy("table_name", "batch_id")


def resume_intake_load(spark: SparkSession, root: str, stop_after: int = 5) -> DataFrame:
    """Stop the full load after ``stop_after`` committed batches, restart it, then run it once more."""
    shop = load_shop(spark, root)
    workspace = fresh_workspace(spark, "load-resume")
    I.run_chain(I.read_intake(spark, root), shop, workspace, budget=stop_after)
    for _ in range(2):
        I.run_chain(I.read_intake(spark, root), shop, workspace)
    return I.table_totals(shop, workspace).orderBy("table_name")


def intake_violations(spark: SparkSession, root: str) -> DataFrame:
    return I.intake_violations(I.read_intake(spark, root), load_shop(spark, root))


# ---------------------------------------------------------------------------
# Deletes and storage


def apply_delete_requests(spark: SparkSession, root: str) -> DataFrame:
    """Apply the delete requests, write the surviving five tables, return each request's outcome."""
    shop = load_shop(spark, root)
    plan = D.plan_deletes(shop, read_table(spark, root, "delete_requests"))
    workspace = fresh_workspace(spark, "deletes")
    for name, df in D.surviving(shop, plan).items():
        df.write.parquet(f"{workspace}/tables/{name}")
    plan.outcomes.write.parquet(f"{workspace}/outcomes")
    return spark.read.parquet(f"{workspace}/outcomes").orderBy("request_id")


def nightly_shop_update(spark: SparkSession, root: str) -> DataFrame:
    """Load all intake into the live tables, carry out the delete requests, and list every row they hold then."""
    folder = fresh_workspace(spark, "live-shop")
    V.start(spark, folder, {spec.name: table_path(root, spec.file) for spec in STORED_SPECS})
    N.nightly_update(spark, folder, I.read_intake(spark, root), read_table(spark, root, "delete_requests"))
    return V.all_rows(V.read(spark, V.latest(spark, folder)))


def blocked_deletes(spark: SparkSession, root: str) -> DataFrame:
    return D.blocking_rows(load_shop(spark, root), read_table(spark, root, "delete_requests"))


def write_order_layout(spark: SparkSession, root: str) -> DataFrame:
    """Write orders laid out by status and user, read them back and count per status."""
    workspace = fresh_workspace(spark, "order-layout")
    S.write_order_layout(load_shop(spark, root).orders, f"{workspace}/orders")
    back = S.read_order_layout(spark, f"{workspace}/orders")
    return back.groupBy("status").agg(F.count(F.lit(1)).alias("row_count")).orderBy("status")


def reload_shop_tables(spark: SparkSession, root: str) -> DataFrame:
    """Drop and rebuild the shop tables in a fresh catalog database, writing only clean tables."""
    workspace = fresh_workspace(spark, "reload")
    database = "shop_" + workspace.rstrip("/").rsplit("-", 1)[-1]
    return S.reload_tables(spark, load_shop(spark, root).by_name(), database, f"{workspace}/warehouse")


# ---------------------------------------------------------------------------
# Streams over the order intake (read in arrival order from the intake file)


def _order_intake_stream(spark: SparkSession, root: str) -> DataFrame:
    return ST.intake_stream(spark, root, file_glob="order_intake.parquet")


def stream_order_intake(spark: SparkSession, root: str) -> DataFrame:
    shop = load_shop(spark, root)
    job = ST.run_order_intake(spark, _order_intake_stream(spark, root), shop.users, shop.orders,
                              fresh_workspace(spark, "intake-stream"))
    return job.outcomes().orderBy("batch_id")


def stream_status_totals(spark: SparkSession, root: str) -> DataFrame:
    shop = load_shop(spark, root)
    job = ST.run_order_intake(spark, _order_intake_stream(spark, root), shop.users, shop.orders,
                              fresh_workspace(spark, "intake-stream"))
    return job.status_totals().orderBy("status")


def daily_order_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running totals per status after each day's run of the order intake stream."""
    shop = load_shop(spark, root)
    return ST.run_daily(spark, I.read_intake(spark, root)["orders"], shop.users, shop.orders,
                        fresh_workspace(spark, "daily-stream")).orderBy("run_day", "status")


def late_order_counts_by_day(spark: SparkSession, root: str) -> DataFrame:
    return LT.run_late_order_counts(spark, _order_intake_stream(spark, root), fresh_workspace(spark, "late-orders"))


def shop_audit(spark: SparkSession, root: str) -> DataFrame:
    """The smoke audit's result sets in one table (``result_set``, ``row`` as JSON)."""
    return A.as_one_table(A.shop_audit(load_shop(spark, root)))


def exact_distinct_buyers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return C.exact_distinct_buyers_by_month(load_shop(spark, root))


def duplicate_line_pairs(spark: SparkSession, root: str) -> DataFrame:
    return C.duplicate_line_pairs(load_shop(spark, root))


def user_spend_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return C.user_spend_reconciliation(load_shop(spark, root))


# ---------------------------------------------------------------------------
# Status history, baskets and customers


def _with_changes(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "order_status_changes"), load_shop(spark, root).orders


def order_backlog_by_day(spark: SparkSession, root: str) -> DataFrame:
    return H.order_backlog_by_day(*_with_changes(spark, root))


def order_lead_times_by_month(spark: SparkSession, root: str) -> DataFrame:
    return H.order_lead_times_by_month(*_with_changes(spark, root))


def order_status_funnel(spark: SparkSession, root: str) -> DataFrame:
    return H.order_status_funnel(*_with_changes(spark, root))


def reconcile_order_status(spark: SparkSession, root: str) -> DataFrame:
    return H.reconcile_order_status(*_with_changes(spark, root))


def frequent_product_pairs(spark: SparkSession, root: str) -> DataFrame:
    return B.frequent_product_pairs(load_shop(spark, root)).orderBy("product_a", "product_b")


def recommend_products(spark: SparkSession, root: str) -> DataFrame:
    return B.recommend_products(load_shop(spark, root)).orderBy("user_id", "rank")


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return CU.customer_rfm_scores(load_shop(spark, root))


def merge_duplicate_users(spark: SparkSession, root: str) -> DataFrame:
    """Write users and orders with duplicate accounts merged, and list the accounts removed."""
    return CU.merge_duplicate_users(load_shop(spark, root), fresh_workspace(spark, "merged-users"))


def intake_batch_latency(spark: SparkSession, root: str) -> DataFrame:
    return AR.intake_batch_latency(I.read_intake(spark, root))


def erase_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Write the users table without the personal data of those who asked to be deleted, and list it."""
    return CU.erase_personal_data(load_shop(spark, root).users, read_table(spark, root, "delete_requests"),
                                  fresh_workspace(spark, "erased-users"))


# ---------------------------------------------------------------------------
# Stock, retention and column profiles


def category_stats_by_status(spark: SparkSession, root: str) -> DataFrame:
    return R.category_stats_by_status(load_shop(spark, root))


def stock_cover(spark: SparkSession, root: str) -> DataFrame:
    return R.stock_cover(load_shop(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return R.cohort_retention(load_shop(spark, root))


def profile_stored_tables(spark: SparkSession, root: str) -> DataFrame:
    return Q.profile_stored_tables(load_shop(spark, root))


# ---------------------------------------------------------------------------
# Tables that follow new data


def sync_order_status(spark: SparkSession, root: str) -> DataFrame:
    """Bring the orders table up to date with the stream of status changes, and list every order's status."""
    changes = OS.change_stream(spark, root, file_glob="order_status_changes.parquet")
    orders = OS.sync_order_status(changes, load_shop(spark, root).orders, fresh_workspace(spark, "order-status"))
    return orders.select(F.col("id").alias("order_id"), "status", "updated_at").orderBy("order_id")


def refresh_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Store the daily sales summary, load all intake into the live tables, and bring the summary up to date."""
    live, folder = fresh_workspace(spark, "live-shop"), fresh_workspace(spark, "sales-summary")
    before = V.start(spark, live, {spec.name: table_path(root, spec.file) for spec in STORED_SPECS})
    SS.start_summary(V.read(spark, before), f"{folder}/summary")
    no_requests = read_table(spark, root, "delete_requests").limit(0)
    after = N.nightly_update(spark, live, I.read_intake(spark, root), no_requests)
    return SS.refresh_summary(spark, folder, before, after, run=1).orderBy("day", "category_id")

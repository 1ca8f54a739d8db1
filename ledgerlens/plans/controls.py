"""Controls: evidence that a report's rows mean what they claim.

A control recomputes a figure independently from the base tables, drills down
to the detail behind one row, counts rows that break a relationship, or
checks a report's grain.  Every control returns a DataFrame, so it can be
asserted on in a test or written next to the report it backs.

Controls that focus on one report row (top product, most frequent user)
take that row with ``limit(1)`` and broadcast it: its size is bounded by
construction, so the detail table is streamed through a broadcast hash join
without a shuffle of its own.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import lookback_cutoff, month_start
from ledgerlens.functions.money import MONEY_SUM
from ledgerlens.operators.patterns import absent_from, grain_counts, skew_safe_join, top_n
from ledgerlens.plans import reports as R
from ledgerlens.sources.schemas import SETTLED_STATUSES, STORED_SPECS
from ledgerlens.sources.tables import Shop


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _count_row(df: DataFrame, label_col: str, label: str, count_col: str = "row_count") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(label).alias(label_col), count_col)


# ---------------------------------------------------------------------------
# Counts


def table_counts(shop: Shop) -> DataFrame:
    """Row count of each stored table by its file name (0 for an empty table)."""
    tables = shop.by_name()
    parts = [_count_row(tables[s.name], "table_name", s.file) for s in STORED_SPECS]
    return _union(parts).orderBy("table_name")


TABLE_COUNTS_SQL = """
SELECT 'shop_categories' AS table_name, count(*) AS row_count FROM shop_categories
UNION ALL SELECT 'shop_order_lines', count(*) FROM shop_order_lines
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'shop_products', count(*) FROM shop_products
UNION ALL SELECT 'shop_users', count(*) FROM shop_users
ORDER BY table_name
"""


def first_reports(shop: Shop) -> dict[str, DataFrame]:
    """The five headline reports with their default parameters."""
    return {
        "top_products_by_revenue": R.top_products_by_revenue(shop),
        "frequent_users": R.frequent_users(shop),
        "inactive_users_90d": R.inactive_users(shop, days=90),
        "top_categories_by_revenue": R.top_categories_by_revenue(shop),
        "big_spenders": R.big_spenders(shop),
    }


def report_row_counts(reports: dict[str, DataFrame]) -> DataFrame:
    """Rows returned by each report, counted after any top-N limit."""
    return _union([_count_row(df, "report", name) for name, df in reports.items()])


REPORT_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({sql}) q"
    for name, sql in [
        ("top_products_by_revenue", R.TOP_PRODUCTS_BY_REVENUE_SQL),
        ("frequent_users", R.FREQUENT_USERS_SQL),
        ("inactive_users_90d", R.INACTIVE_USERS_90D_SQL),
        ("top_categories_by_revenue", R.TOP_CATEGORIES_BY_REVENUE_SQL),
        ("big_spenders", R.BIG_SPENDERS_SQL),
    ])


def edge_value_counts(products: DataFrame) -> DataFrame:
    """Products with zero price and with zero stock, counted in one scan."""
    counts = products.agg(F.count_if(F.col("price") == 0).alias("zero_price"),
                          F.count_if(F.col("stock") == 0).alias("zero_stock"))
    return counts.unpivot([], ["zero_price", "zero_stock"], "label", "row_count")


EDGE_VALUE_COUNTS_SQL = """
SELECT 'zero_price' AS label, count(*) FILTER (WHERE price = 0) AS row_count FROM shop_products
UNION ALL
SELECT 'zero_stock', count(*) FILTER (WHERE stock = 0) FROM shop_products
"""


def _orphans(child: DataFrame, fk: str, parent: DataFrame, label: str) -> DataFrame:
    # Collapse the child to one row per key first (a hot key becomes one row per
    # map task), then test the keys against the parent and add the counts back.
    per_key = child.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("n"))
    missing = absent_from(per_key, fk, parent, "id", other_unique=True)
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count")).select(
        F.lit(label).alias("problem"), "row_count")


def orphan_counts(shop: Shop) -> DataFrame:
    """Rows whose foreign key points to no parent, for all four keys, zeros included."""
    return _union([
        _orphans(shop.orders, "user_id", shop.users, "orders_without_user"),
        _orphans(shop.products, "category_id", shop.categories, "products_without_category"),
        _orphans(shop.order_items, "order_id", shop.orders, "lines_without_order"),
        _orphans(shop.order_items, "product_id", shop.products, "lines_without_product"),
    ])


ORPHAN_COUNTS_SQL = """
SELECT 'orders_without_user' AS problem, count(*) AS row_count FROM shop_orders o
 WHERE o.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.id = o.user_id)
UNION ALL
SELECT 'products_without_category', count(*) FROM shop_products p
 WHERE p.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_categories c WHERE c.id = p.category_id)
UNION ALL
SELECT 'lines_without_order', count(*) FROM shop_order_lines l
 WHERE l.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = l.order_id)
UNION ALL
SELECT 'lines_without_product', count(*) FROM shop_order_lines l
 WHERE l.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.id = l.product_id)
"""


def preview(df: DataFrame, columns: list[str], key: str = "id", n: int = 5) -> DataFrame:
    """The n rows with the smallest key, selected columns exactly as stored."""
    return top_n(df, n, [F.asc(key)]).select(*columns)


PREVIEW_USERS_SQL = "SELECT id, email, name, active FROM shop_users ORDER BY id LIMIT 5"
PREVIEW_PRODUCTS_SQL = "SELECT id, code, name, price, stock FROM shop_products ORDER BY id LIMIT 5"


# ---------------------------------------------------------------------------
# Recomputations


def _agree(reported: Column, recomputed: Column) -> Column:
    return reported.eqNullSafe(recomputed).alias("ok")


def recompute_top_product(shop: Shop, statuses=None, report: DataFrame | None = None) -> DataFrame:
    """Recompute the top product's revenue from its lines; ``ok`` is NULL-safe equality.

    ``report`` defaults to ``top_products_by_revenue``; pass another result to check it.
    """
    report = R.top_products_by_revenue(shop, statuses=statuses) if report is None else report
    top = (top_n(report, 1, [F.desc("revenue"), F.asc("product_id")])
           .select("product_id", F.col("revenue").alias("reported")))
    lines = shop.order_items.join(F.broadcast(top.select("product_id")), "product_id")
    orders = R.scoped_orders(shop.orders, statuses).select(F.col("id").alias("order_id"))
    recomputed = (lines.join(orders, "order_id", "left_semi")
                  .groupBy("product_id").agg(F.sum("subtotal").alias("recomputed")))
    out = top.join(recomputed, "product_id", "left")
    return out.select("product_id", "reported", "recomputed", _agree(F.col("reported"), F.col("recomputed")))


RECOMPUTE_TOP_PRODUCT_SQL = f"""
WITH top AS ({R.TOP_PRODUCTS_BY_REVENUE_SQL.replace('LIMIT 5', 'LIMIT 1')}),
rec AS (SELECT l.product_id, sum(l.subtotal) AS recomputed
        FROM shop_order_lines l JOIN shop_orders o ON o.id = l.order_id
        WHERE o.status <> 'cancelled' AND l.product_id IN (SELECT product_id FROM top)
        GROUP BY l.product_id)
SELECT top.product_id, top.revenue AS reported, rec.recomputed,
       top.revenue IS NOT DISTINCT FROM rec.recomputed AS ok
FROM top LEFT JOIN rec ON rec.product_id = top.product_id
"""


def recompute_top_category(shop: Shop, statuses=SETTLED_STATUSES, report: DataFrame | None = None) -> DataFrame:
    """Recompute the top category's revenue in the report's own settled scope."""
    report = R.top_categories_by_revenue(shop, statuses=statuses) if report is None else report
    top = (top_n(report, 1, [F.desc("revenue"), F.asc("category_id")])
           .select("category_id", F.col("revenue").alias("reported")))
    members = (shop.products.join(F.broadcast(top.select("category_id")), "category_id")
               .select(F.col("id").alias("product_id"), "category_id"))
    orders = R.scoped_orders(shop.orders, statuses).select(F.col("id").alias("order_id"))
    lines = shop.order_items.join(orders, "order_id", "left_semi")
    per_product = lines.groupBy("product_id").agg(F.sum("subtotal").alias("revenue"))
    recomputed = (per_product.join(members, "product_id")
                  .groupBy("category_id").agg(F.sum("revenue").cast(MONEY_SUM).alias("recomputed")))
    out = top.join(recomputed, "category_id", "left")
    return out.select("category_id", "reported", "recomputed", _agree(F.col("reported"), F.col("recomputed")))


RECOMPUTE_TOP_CATEGORY_SQL = f"""
WITH top AS ({R.TOP_CATEGORIES_BY_REVENUE_SQL.replace('LIMIT 7', 'LIMIT 1')}),
rec AS (SELECT p.category_id, sum(l.subtotal) AS recomputed
        FROM shop_order_lines l
        JOIN shop_orders o ON o.id = l.order_id
        JOIN shop_products p ON p.id = l.product_id
        WHERE o.status IN ('paid', 'shipped', 'delivered') AND p.category_id IN (SELECT category_id FROM top)
        GROUP BY p.category_id)
SELECT top.category_id, top.revenue AS reported, rec.recomputed,
       top.revenue IS NOT DISTINCT FROM rec.recomputed AS ok
FROM top LEFT JOIN rec ON rec.category_id = top.category_id
"""


def recompute_product_revenue_all(shop: Shop, statuses=None) -> DataFrame:
    """Check every product's ranking input against an independent recomputation.

    The recomputation joins lines to their orders (an inner join on the
    order key) rather than reusing the report's semi-join and aggregate.
    """
    reported = R.product_revenue(shop, statuses).withColumnRenamed("revenue", "reported")
    orders = R.scoped_orders(shop.orders, statuses).select(F.col("id").alias("order_id"))
    recomputed = (shop.order_items.select("order_id", "product_id", "subtotal").join(orders, "order_id")
                  .groupBy("product_id").agg(F.sum("subtotal").alias("recomputed")))
    recomputed = recomputed.join(shop.products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    out = reported.join(recomputed, "product_id", "full")
    return (out.select("product_id", "reported", "recomputed", _agree(F.col("reported"), F.col("recomputed")))
            .orderBy("product_id"))


RECOMPUTE_PRODUCT_REVENUE_ALL_SQL = """
WITH rep AS (SELECT product_id, sum(subtotal) AS reported FROM shop_order_lines
             WHERE order_id IN (SELECT id FROM shop_orders WHERE status <> 'cancelled')
               AND product_id IN (SELECT id FROM shop_products)
             GROUP BY product_id),
rec AS (SELECT l.product_id, sum(l.subtotal) AS recomputed
        FROM shop_order_lines l JOIN shop_orders o ON o.id = l.order_id JOIN shop_products p ON p.id = l.product_id
        WHERE o.status <> 'cancelled' GROUP BY l.product_id)
SELECT coalesce(rep.product_id, rec.product_id) AS product_id, rep.reported, rec.recomputed,
       rep.reported IS NOT DISTINCT FROM rec.recomputed AS ok
FROM rep FULL JOIN rec ON rec.product_id = rep.product_id
ORDER BY 1
"""


def spot_check_user_spend(orders: DataFrame, user_id: int = 42, statuses=None) -> DataFrame:
    """One user's order count and spend straight from the header table (no row if none)."""
    mine = R.scoped_orders(orders, statuses).where(F.col("user_id") == user_id)
    return mine.groupBy("user_id").agg(F.count(F.lit(1)).alias("order_count"), F.sum("total").alias("spend"))


SPOT_CHECK_USER_SPEND_SQL = """
SELECT user_id, count(*) AS order_count, sum(total) AS spend
FROM shop_orders WHERE user_id = 42 AND status <> 'cancelled' GROUP BY user_id
"""


# ---------------------------------------------------------------------------
# Drill-downs


def drill_down_frequent_user(shop: Shop, min_orders: int = 3) -> DataFrame:
    """The most frequent user's non-cancelled orders, oldest first (NULL time last)."""
    top = R.frequent_users(shop, min_orders).limit(1).select("user_id", "order_count")
    orders = R.scoped_orders(shop.orders).join(F.broadcast(top), "user_id")
    return (orders.select("user_id", "order_count", F.col("id").alias("order_id"), "status", "created_at")
            .orderBy(F.asc_nulls_last("created_at"), "order_id"))


DRILL_DOWN_FREQUENT_USER_SQL = f"""
WITH top AS (SELECT user_id, order_count FROM ({R.FREQUENT_USERS_SQL}) f LIMIT 1)
SELECT o.user_id, top.order_count, o.id AS order_id, o.status, o.created_at
FROM shop_orders o JOIN top ON top.user_id = o.user_id
WHERE o.status <> 'cancelled'
ORDER BY o.created_at NULLS LAST, o.id
"""


def _recount(shop: Shop, days: int, as_of, report: DataFrame | None) -> DataFrame:
    """For the lowest-id user of an inactivity report: orders since the cutoff and overall."""
    report = R.inactive_users(shop, days=days, as_of=as_of) if report is None else report
    user = report.agg(F.min("user_id").alias("user_id")).where(F.col("user_id").isNotNull())
    cutoff = lookback_cutoff(as_of, days)
    mine = shop.orders.join(F.broadcast(user), "user_id")
    counts = mine.groupBy("user_id").agg(F.count_if(F.col("created_at") >= cutoff).alias("recent"),
                                         F.count(F.lit(1)).alias("overall"))
    out = user.join(counts, "user_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("user_id", F.coalesce("recent", zero).alias("recent"),
                      F.coalesce("overall", zero).alias("overall"))


def inactive_user_history(shop: Shop, days: int = 90, as_of: dt.date | str = R.AS_OF,
                          report: DataFrame | None = None) -> DataFrame:
    """Orders of the lowest-id inactive user inside the window (must be 0) and overall."""
    return _recount(shop, days, as_of, report).select(
        "user_id", F.col("recent").alias("recent_orders"), F.col("overall").alias("all_orders"))


INACTIVE_USER_HISTORY_SQL = f"""
WITH u AS (SELECT min(user_id) AS user_id FROM ({R.INACTIVE_USERS_90D_SQL}) r)
SELECT u.user_id,
       (SELECT count(*) FROM shop_orders o WHERE o.user_id = u.user_id
          AND o.created_at >= TIMESTAMP '2025-10-23 00:00:00') AS recent_orders,
       (SELECT count(*) FROM shop_orders o WHERE o.user_id = u.user_id) AS all_orders
FROM u WHERE u.user_id IS NOT NULL
"""

# Verdict labels printed by the inactivity control, kept in the shop's language.
VERDICT_INACTIVE = "CORRECTO: Es inactivo"
VERDICT_ACTIVE = "ERROR: Tiene órdenes"


def inactive_user_verdict(shop: Shop, days: int = 60, as_of: dt.date | str = R.AS_OF,
                          report: DataFrame | None = None) -> DataFrame:
    """Recount the lowest-id inactive user's recent orders and label the outcome."""
    out = _recount(shop, days, as_of, report)
    return out.select("user_id", F.col("recent").alias("found"),
                      F.when(F.col("recent") == 0, VERDICT_INACTIVE).otherwise(VERDICT_ACTIVE).alias("verdict"))


INACTIVE_USER_VERDICT_SQL = f"""
WITH u AS (SELECT min(user_id) AS user_id FROM ({R.INACTIVE_USERS_60D_SQL}) r),
f AS (SELECT u.user_id, (SELECT count(*) FROM shop_orders o WHERE o.user_id = u.user_id
          AND o.created_at >= TIMESTAMP '2025-11-22 00:00:00') AS found
      FROM u WHERE u.user_id IS NOT NULL)
SELECT user_id, found,
       CASE WHEN found = 0 THEN '{VERDICT_INACTIVE}' ELSE '{VERDICT_ACTIVE}' END AS verdict
FROM f
"""


# ---------------------------------------------------------------------------
# Reconciliation, grain and fan-out


def order_reconciliation(shop: Shop) -> DataFrame:
    """Per order: header total, summed line subtotals (0.00 without lines) and the gap."""
    lines = shop.order_items.groupBy("order_id").agg(F.sum("subtotal").alias("line_sum"))
    orders = shop.orders.select(F.col("id").alias("order_id"), "user_id", "total", "status", "created_at")
    both = orders.join(lines, "order_id", "left")
    detail = F.coalesce(F.col("line_sum"), F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM)
    return both.select(
        "order_id", "user_id", "total", "status", "created_at", detail.alias("detail_total"),
        F.col("line_sum").isNull().alias("no_lines"),
        (F.col("total") - detail).cast("decimal(23,2)").alias("difference"))


def reconcile_order_totals(shop: Shop) -> DataFrame:
    """Compare every order's header total with the sum of its line subtotals."""
    rec = order_reconciliation(shop)
    return (rec.select("order_id", "total", "detail_total", "difference",
                       (F.col("difference") == 0).alias("ok"))
            .orderBy("order_id"))


RECONCILE_ORDER_TOTALS_SQL = """
WITH l AS (SELECT order_id, sum(subtotal) AS s FROM shop_order_lines GROUP BY order_id)
SELECT o.id AS order_id, o.total, CAST(coalesce(l.s, 0) AS DECIMAL(22,2)) AS detail_total,
       CAST(o.total - coalesce(l.s, 0) AS DECIMAL(23,2)) AS difference,
       o.total - coalesce(l.s, 0) = 0 AS ok
FROM shop_orders o LEFT JOIN l ON l.order_id = o.id
ORDER BY o.id
"""


def user_spend_reconciliation(shop: Shop, statuses=None) -> DataFrame:
    """Per user: header spend of the orders in scope against the line revenue of the same orders.

    Two money measures of one customer that should agree; users whose gap is
    not zero point at orders whose header total and lines disagree.  Lines
    are summed per order before the join, so a header total is never
    repeated by a one-to-many join, and the per-user sums are partial sums on
    the map side (a user holding a third of all orders costs one row per map
    task before the shuffle).  Scope as in the reports: not cancelled by
    default.
    """
    rec = R.scoped_orders(order_reconciliation(shop), statuses)
    agg = rec.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total").cast(MONEY_SUM).alias("header_spend"),
        F.sum("detail_total").cast("decimal(32,2)").alias("line_revenue"),
        F.sum("difference").cast("decimal(33,2)").alias("gap"),
        F.count_if(F.col("difference") != 0).alias("mismatched_orders"))
    return agg.orderBy(F.asc_nulls_last("user_id"))


USER_SPEND_RECONCILIATION_SQL = """
WITH l AS (SELECT order_id, sum(subtotal) AS s FROM shop_order_lines GROUP BY order_id),
r AS (SELECT o.user_id, o.total, coalesce(l.s, 0) AS d
      FROM shop_orders o LEFT JOIN l ON l.order_id = o.id WHERE o.status <> 'cancelled')
SELECT user_id, count(*) AS order_count, CAST(sum(total) AS DECIMAL(22,2)) AS header_spend,
       CAST(sum(d) AS DECIMAL(32,2)) AS line_revenue, CAST(sum(total - d) AS DECIMAL(33,2)) AS gap,
       count(*) FILTER (WHERE total - d <> 0) AS mismatched_orders
FROM r GROUP BY user_id ORDER BY user_id NULLS LAST
"""


def reconcile_mismatch_by_month(shop: Shop) -> DataFrame:
    """Per order month and status: orders, mismatches, orders without lines, net and absolute gap."""
    rec = order_reconciliation(shop).where(F.col("created_at").isNotNull())
    agg = rec.groupBy(month_start("created_at").alias("month"), "status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("difference") != 0).alias("mismatched"),
        F.count_if(F.col("no_lines")).alias("no_lines"),
        F.sum("difference").cast("decimal(33,2)").alias("net_difference"),
        F.sum(F.abs("difference")).cast("decimal(33,2)").alias("abs_difference"))
    return agg.orderBy("month", "status")


RECONCILE_MISMATCH_BY_MONTH_SQL = """
WITH l AS (SELECT order_id, sum(subtotal) AS s FROM shop_order_lines GROUP BY order_id),
r AS (SELECT o.id, o.status, o.created_at, l.s IS NULL AS no_lines, o.total - coalesce(l.s, 0) AS d
      FROM shop_orders o LEFT JOIN l ON l.order_id = o.id WHERE o.created_at IS NOT NULL)
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, status, count(*) AS orders,
       count(*) FILTER (WHERE d <> 0) AS mismatched, count(*) FILTER (WHERE no_lines) AS no_lines,
       CAST(sum(d) AS DECIMAL(33,2)) AS net_difference, CAST(sum(abs(d)) AS DECIMAL(33,2)) AS abs_difference
FROM r GROUP BY 1, 2 ORDER BY 1, 2
"""


def join_fanout(parent: DataFrame, child: DataFrame, child_key: str, parent_key: str = "id") -> DataFrame:
    """Whether an inner parent-child join inflates parent counts.

    Counts per key on each side replace the join itself: the joined row count
    is the sum of the products of the per-key counts, so no fanned-out rows
    are ever materialised.
    """
    kids = child.where(F.col(child_key).isNotNull()).groupBy(child_key).agg(F.count(F.lit(1)).alias("c"))
    parents = parent.groupBy(F.col(parent_key).alias(child_key)).agg(F.count(F.lit(1)).alias("p"))
    both = kids.join(parents, child_key)
    agg = both.agg(F.coalesce(F.sum(F.col("c") * F.col("p")), F.lit(0)).cast("bigint").alias("joined_rows"),
                   F.count(F.lit(1)).alias("distinct_parents"))
    return agg.withColumn("inflated", F.col("joined_rows") > F.col("distinct_parents"))


JOIN_FANOUT_SQL = """
SELECT count(*) AS joined_rows, count(DISTINCT o.id) AS distinct_parents,
       count(*) > count(DISTINCT o.id) AS inflated
FROM shop_orders o JOIN shop_order_lines l ON l.order_id = o.id
"""


def grain_keys(shop: Shop) -> dict[str, tuple[DataFrame, tuple[str, ...]]]:
    """Each report with its default parameters and its grain key."""
    return {
        "top_products_by_revenue": (R.top_products_by_revenue(shop), ("product_id",)),
        "top_products_by_units": (R.top_products_by_units(shop), ("product_id",)),
        "top_products_by_sales": (R.top_products_by_sales(shop), ("product_id",)),
        "frequent_products": (R.frequent_products(shop), ("product_id",)),
        "unsold_products": (R.unsold_products(shop), ("product_id",)),
        "frequent_users": (R.frequent_users(shop), ("user_id",)),
        "big_spenders": (R.big_spenders(shop), ("user_id",)),
        "top_customers_by_spend": (R.top_customers_by_spend(shop), ("user_id",)),
        "top_customers_by_orders": (R.top_customers_by_orders(shop), ("user_id",)),
        "users_without_orders": (R.users_without_orders(shop), ("user_id",)),
        "inactive_users_90d": (R.inactive_users(shop, days=90), ("user_id",)),
        "inactive_users_60d": (R.inactive_users(shop, days=60), ("user_id",)),
        "top_categories_by_revenue": (R.top_categories_by_revenue(shop), ("category_id",)),
        "category_stats": (R.category_stats(shop), ("category_id",)),
        "order_summary": (order_summary(shop), ("order_id",)),
        "sales_by_status": (R.sales_by_status(shop), ("status",)),
        "first_purchase_cohorts": (R.first_purchase_cohorts(shop), ("cohort_month",)),
        "signup_cohorts": (R.signup_cohorts(shop), ("cohort_month",)),
    }


def report_grain_checks(reports: dict[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    """Per report: rows, distinct grain keys (NULL is a value) and whether they agree."""
    parts = [grain_counts(df, keys).select(F.lit(name).alias("report"), "row_count", "key_count")
             for name, (df, keys) in reports.items()]
    return _union(parts).withColumn("ok", F.col("row_count") == F.col("key_count"))


def order_summary(shop: Shop) -> DataFrame:
    """One row per order of a known user: customer, total, status, line count and units."""
    lines = shop.order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("units"))
    users = shop.users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"), "email")
    orders = shop.orders.select(F.col("id").alias("order_id"), "user_id", "total", "status")
    orders = skew_safe_join(orders, users, "user_id", salt_by=["order_id"])
    out = orders.join(lines, "order_id", "left")
    return out.select("order_id", "user_name", "email", "total", "status",
                      F.coalesce("line_count", F.lit(0).cast("bigint")).alias("line_count"),
                      "units").orderBy("order_id")


ORDER_SUMMARY_SQL = """
WITH l AS (SELECT order_id, count(*) AS line_count, sum(quantity) AS units FROM shop_order_lines GROUP BY order_id)
SELECT o.id AS order_id, u.name AS user_name, u.email, o.total, o.status,
       coalesce(l.line_count, 0) AS line_count, l.units
FROM shop_orders o JOIN shop_users u ON u.id = o.user_id LEFT JOIN l ON l.order_id = o.id
ORDER BY o.id
"""


def _grain_sql(name: str, sql: str, key: str) -> str:
    return (f"SELECT '{name}' AS report, (SELECT count(*) FROM ({sql}) a) AS row_count, "
            f"(SELECT count(*) FROM (SELECT DISTINCT {key} FROM ({sql}) b) c) AS key_count")


REPORT_GRAIN_CHECKS_SQL = "SELECT *, row_count = key_count AS ok FROM (\n" + "\nUNION ALL\n".join(
    _grain_sql(n, s, k) for n, s, k in [
        ("top_products_by_revenue", R.TOP_PRODUCTS_BY_REVENUE_SQL, "product_id"),
        ("top_products_by_units", R.TOP_PRODUCTS_BY_UNITS_SQL, "product_id"),
        ("top_products_by_sales", R.TOP_PRODUCTS_BY_SALES_SQL, "product_id"),
        ("frequent_products", R.FREQUENT_PRODUCTS_SQL, "product_id"),
        ("unsold_products", R.UNSOLD_PRODUCTS_SQL, "product_id"),
        ("frequent_users", R.FREQUENT_USERS_SQL, "user_id"),
        ("big_spenders", R.BIG_SPENDERS_SQL, "user_id"),
        ("top_customers_by_spend", R.TOP_CUSTOMERS_BY_SPEND_SQL, "user_id"),
        ("top_customers_by_orders", R.TOP_CUSTOMERS_BY_ORDERS_SQL, "user_id"),
        ("users_without_orders", R.USERS_WITHOUT_ORDERS_SQL, "user_id"),
        ("inactive_users_90d", R.INACTIVE_USERS_90D_SQL, "user_id"),
        ("inactive_users_60d", R.INACTIVE_USERS_60D_SQL, "user_id"),
        ("top_categories_by_revenue", R.TOP_CATEGORIES_BY_REVENUE_SQL, "category_id"),
        ("category_stats", R.CATEGORY_STATS_SQL, "category_id"),
        ("order_summary", ORDER_SUMMARY_SQL, "order_id"),
        ("sales_by_status", R.SALES_BY_STATUS_SQL, "status"),
        ("first_purchase_cohorts", R.FIRST_PURCHASE_COHORTS_SQL, "cohort_month"),
        ("signup_cohorts", R.SIGNUP_COHORTS_SQL, "cohort_month"),
    ]) + "\n) g"


def normalized_email() -> Column:
    """The email without surrounding white space, in simple lower case."""
    # lower() depends on the place of a sigma in its word and adds a dot to a dotted I.
    return F.lower(F.translate(F.regexp_replace("email", r"(?U)^\s+|\s+$", ""), "İΣ", "iσ")).alias("normalized")


def user_email_clashes(users: DataFrame) -> DataFrame:
    """Emails that differ as stored but agree ignoring case and surrounding white space."""
    agg = users.where(F.col("email").isNotNull()).groupBy(normalized_email()).agg(
        F.count(F.lit(1)).alias("users"), F.min("id").alias("min_user_id"), F.max("id").alias("max_user_id"))
    return agg.where(F.col("users") >= 2).orderBy("normalized")


USER_EMAIL_CLASHES_SQL = """
SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS normalized, count(*) AS users,
       min(id) AS min_user_id, max(id) AS max_user_id
FROM shop_users WHERE email IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2 ORDER BY 1
"""


def exact_distinct_buyers_by_month(shop: Shop) -> DataFrame:
    """Exact distinct buyers per order month (all statuses): the control for the estimate."""
    pairs = (shop.orders.where(F.col("created_at").isNotNull())
             .select(month_start("created_at").alias("month"), "user_id").distinct())
    return (pairs.groupBy("month").agg(F.count("user_id").alias("buyers")).orderBy("month"))


EXACT_DISTINCT_BUYERS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(DISTINCT user_id) AS buyers
FROM shop_orders WHERE created_at IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def duplicate_line_pairs(shop: Shop) -> DataFrame:
    """Order/product pairs stored on more than one line, with their lines, units and id range."""
    agg = (shop.order_items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
           .groupBy("order_id", "product_id")
           .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
                F.min("id").alias("min_line_id"), F.max("id").alias("max_line_id")))
    return agg.where(F.col("lines") > 1).orderBy("order_id", "product_id")


DUPLICATE_LINE_PAIRS_SQL = """
SELECT order_id, product_id, count(*) AS lines, sum(quantity) AS units, min(id) AS min_line_id,
       max(id) AS max_line_id
FROM shop_order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1 ORDER BY 1, 2
"""

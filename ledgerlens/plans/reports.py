"""Sales and customer reports over the stored shop tables.

Every report states its grain (what one row stands for), its order scope and
its money measure:

* product and category reports sum line ``subtotal`` (the price at purchase);
* user and status reports sum the order header ``total``;
* the default scope is "not cancelled"; settled means paid, shipped or
  delivered; some reports read all orders.

Plans are written for large tables: facts are aggregated to the entity grain
with a map-side partial aggregate before any join on a skewed key (one user
places ~2% of orders, one product is on ~10% of lines), presence tests use
semi/anti joins, and top-N reports plan as ``TakeOrderedAndProject`` with
only the winners broadcast back for their names.

Each report has a DuckDB statement beside it (``*_SQL``) that states the same
result over the stored tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ledgerlens.functions.dates import day_of, lookback_cutoff, month_start, ntz
from ledgerlens.functions.money import MONEY_SUM, mean_money
from ledgerlens.operators.patterns import (absent_from, exact_above_mean, mean_stats, present_in, skew_safe_join,
                                           spread_by, top_n, with_attributes)
from ledgerlens.sources.schemas import CANCELLED, SETTLED_STATUSES
from ledgerlens.sources.tables import Shop

AS_OF = dt.date(2026, 1, 21)
ALL = "all"


def _sql_mean(expr: str) -> str:
    """DuckDB: exact mean of non-negative money, rounded half up to cents."""
    return (f"CAST(CASE WHEN count({expr}) = 0 THEN NULL ELSE "
            f"((2 * CAST(sum({expr}) * 100 AS HUGEINT) + count({expr})) // (2 * count({expr}))) * 0.01 "
            f"END AS DECIMAL(12,2))")


# ---------------------------------------------------------------------------
# Scopes and shared aggregates


def scoped_orders(orders: DataFrame, statuses: Sequence[str] | str | None = None) -> DataFrame:
    """Orders in a scope: ``None`` = not cancelled, ``"all"``, or a status list."""
    if statuses is None:
        return orders.where(F.col("status") != CANCELLED)
    if statuses == ALL:
        return orders
    return orders.where(F.col("status").isin(list(statuses)))


def counted_lines(shop: Shop, statuses: Sequence[str] | str | None = None) -> DataFrame:
    """Order lines whose order exists in the given scope (repeated pairs each count)."""
    if statuses == ALL:
        return present_in(shop.order_items, "order_id", shop.orders)
    return present_in(shop.order_items, "order_id", scoped_orders(shop.orders, statuses))


def product_revenue(shop: Shop, statuses: Sequence[str] | str | None = None) -> DataFrame:
    """Per existing product: summed line subtotal of counted lines (``product_id, revenue``).

    Aggregated before the product lookup, so the hot product is one row per
    map task by the time it is shuffled.
    """
    rev = counted_lines(shop, statuses).groupBy("product_id").agg(F.sum("subtotal").alias("revenue"))
    return present_in(rev, "product_id", shop.products)


def category_revenue(shop: Shop, statuses: Sequence[str] | str | None = None) -> DataFrame:
    """Per existing category: summed subtotal of counted lines of its existing products."""
    prod = product_revenue(shop, statuses)
    owners = shop.products.select(F.col("id").alias("product_id"), "category_id")
    rev = (prod.join(owners, "product_id")
           .groupBy("category_id").agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue")))
    return present_in(rev, "category_id", shop.categories)


# ---------------------------------------------------------------------------
# Product reports


def top_products_by_revenue(shop: Shop, n: int = 5, statuses=None) -> DataFrame:
    """The n products with the most line revenue in scope (ties: lowest id)."""
    top = top_n(product_revenue(shop, statuses), n, [F.desc("revenue"), F.asc("product_id")])
    named = with_attributes(top, "product_id", shop.products, {"name": "product_name"}, bounded=True)
    return named.select("product_id", "product_name", "revenue").orderBy(F.desc("revenue"), "product_id")


TOP_PRODUCTS_BY_REVENUE_SQL = """
SELECT p.id AS product_id, p.name AS product_name, r.revenue
FROM (SELECT product_id, sum(subtotal) AS revenue
      FROM shop_order_lines
      WHERE order_id IN (SELECT id FROM shop_orders WHERE status <> 'cancelled')
      GROUP BY product_id) r
JOIN shop_products p ON p.id = r.product_id
ORDER BY r.revenue DESC, p.id
LIMIT 5
"""


def top_products_by_units(shop: Shop, n: int = 5) -> DataFrame:
    """The n products with the most units over all lines (orders are not read)."""
    agg = shop.order_items.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum("subtotal").alias("revenue"))
    top = top_n(present_in(agg, "product_id", shop.products), n, [F.desc("units"), F.asc("product_id")])
    named = with_attributes(top, "product_id", shop.products, {"name": "product_name"}, bounded=True)
    return named.select("product_id", "product_name", "units", "revenue").orderBy(F.desc("units"), "product_id")


TOP_PRODUCTS_BY_UNITS_SQL = """
SELECT p.id AS product_id, p.name AS product_name, r.units, r.revenue
FROM (SELECT product_id, sum(quantity) AS units, sum(subtotal) AS revenue
      FROM shop_order_lines GROUP BY product_id) r
JOIN shop_products p ON p.id = r.product_id
ORDER BY r.units DESC, p.id
LIMIT 5
"""


def product_sale_counts(shop: Shop, statuses=None) -> DataFrame:
    """Per existing product: number of counted lines (``product_id, sale_count``)."""
    agg = counted_lines(shop, statuses).groupBy("product_id").agg(F.count(F.lit(1)).alias("sale_count"))
    return present_in(agg, "product_id", shop.products)


def top_products_by_sales(shop: Shop, n: int = 5) -> DataFrame:
    """The n products on the most lines of orders that are not cancelled."""
    top = top_n(product_sale_counts(shop), n, [F.desc("sale_count"), F.asc("product_id")])
    named = with_attributes(top, "product_id", shop.products, {"name": "product_name"}, bounded=True)
    return named.select("product_id", "product_name", "sale_count").orderBy(F.desc("sale_count"), "product_id")


TOP_PRODUCTS_BY_SALES_SQL = """
SELECT p.id AS product_id, p.name AS product_name, r.sale_count
FROM (SELECT product_id, count(*) AS sale_count
      FROM shop_order_lines
      WHERE order_id IN (SELECT id FROM shop_orders WHERE status <> 'cancelled')
      GROUP BY product_id) r
JOIN shop_products p ON p.id = r.product_id
ORDER BY r.sale_count DESC, p.id
LIMIT 5
"""


def frequent_products(shop: Shop, more_than: int = 100) -> DataFrame:
    """Products on strictly more than ``more_than`` lines of non-cancelled orders."""
    kept = product_sale_counts(shop).where(F.col("sale_count") > more_than)
    named = with_attributes(kept, "product_id", shop.products, {"name": "product_name"})
    return named.select("product_id", "product_name", "sale_count").orderBy(F.desc("sale_count"), "product_id")


FREQUENT_PRODUCTS_SQL = """
SELECT p.id AS product_id, p.name AS product_name, r.sale_count
FROM (SELECT product_id, count(*) AS sale_count
      FROM shop_order_lines
      WHERE order_id IN (SELECT id FROM shop_orders WHERE status <> 'cancelled')
      GROUP BY product_id) r
JOIN shop_products p ON p.id = r.product_id
WHERE r.sale_count > 100
ORDER BY r.sale_count DESC, p.id
"""


def unsold_products(shop: Shop) -> DataFrame:
    """Products that appear on no order line of any order or status."""
    out = absent_from(shop.products.withColumnRenamed("id", "product_id"), "product_id",
                      shop.order_items, "product_id")
    return out.select("product_id", F.col("name").alias("product_name")).orderBy("product_id")


UNSOLD_PRODUCTS_SQL = """
SELECT p.id AS product_id, p.name AS product_name
FROM shop_products p
WHERE NOT EXISTS (SELECT 1 FROM shop_order_lines l WHERE l.product_id = p.id)
ORDER BY p.id
"""


def product_catalog(shop: Shop, n: int = 10) -> DataFrame:
    """First n catalogue rows by category name, product name, id (code-point order)."""
    cats = shop.categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    listed = shop.products.join(cats, "category_id")
    top = top_n(listed, n, [F.asc("category_name"), F.asc("name"), F.asc("id")])
    return top.select("code", F.col("name").alias("product_name"), "category_name", "price", "stock")


PRODUCT_CATALOG_PAGE_SQL = """
SELECT p.code, p.name AS product_name, c.name AS category_name, p.price, p.stock
FROM shop_products p JOIN shop_categories c ON c.id = p.category_id
ORDER BY c.name, p.name, p.id
LIMIT 10
"""


def top_products_per_category(shop: Shop, k: int = 3, statuses=None) -> DataFrame:
    """The k highest-revenue products of each category (ties: lowest product id).

    ``row_number() <= k`` lets Spark insert a partial per-group limit
    (WindowGroupLimit) before the shuffle, so a category holding most
    products still sends only k rows per map task.
    """
    owners = shop.products.select(F.col("id").alias("product_id"), "category_id")
    rev = product_revenue(shop, statuses).join(owners, "product_id")
    rev = present_in(rev, "category_id", shop.categories)
    w = Window.partitionBy("category_id").orderBy(F.desc("revenue"), F.asc("product_id"))
    ranked = rev.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("category_id", F.col("rank").cast("int"), "product_id", "revenue").orderBy("category_id", "rank")


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH r AS (
  SELECT p.category_id, l.product_id, sum(l.subtotal) AS revenue
  FROM shop_order_lines l
  JOIN shop_orders o ON o.id = l.order_id AND o.status <> 'cancelled'
  JOIN shop_products p ON p.id = l.product_id
  JOIN shop_categories c ON c.id = p.category_id
  GROUP BY p.category_id, l.product_id),
k AS (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY revenue DESC, product_id) AS rank FROM r)
SELECT category_id, CAST(rank AS INTEGER) AS rank, product_id, revenue
FROM k WHERE rank <= 3 ORDER BY category_id, rank
"""


def off_catalog_price_lines(shop: Shop) -> DataFrame:
    """Per product: lines sold at a price other than the catalogue price, and the gap.

    Lines are first reduced to one row per (product, unit price), which
    collapses a hot product to its handful of distinct prices before the
    lookup of the catalogue price.
    """
    per_price = shop.order_items.groupBy("product_id", "unit_price").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"))
    prices = shop.products.select(F.col("id").alias("product_id"), F.col("price"))
    joined = per_price.join(prices, "product_id")
    off = F.col("unit_price") != F.col("price")
    agg = joined.groupBy("product_id").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(off, F.col("n")).otherwise(0)).alias("off_lines"),
        F.sum(F.when(F.col("unit_price") < F.col("price"), F.col("n")).otherwise(0)).alias("below"),
        F.sum(F.col("q").cast(T.DecimalType(20, 0)) * (F.col("unit_price") - F.col("price")))
        .cast(MONEY_SUM).alias("revenue_gap"))
    return agg.where(F.col("off_lines") > 0).orderBy("product_id")


OFF_CATALOG_PRICE_LINES_SQL = """
SELECT l.product_id, count(*) AS lines,
       count(*) FILTER (WHERE l.unit_price <> p.price) AS off_lines,
       count(*) FILTER (WHERE l.unit_price < p.price) AS below,
       CAST(sum(l.quantity * (l.unit_price - p.price)) AS DECIMAL(22,2)) AS revenue_gap
FROM shop_order_lines l JOIN shop_products p ON p.id = l.product_id
GROUP BY l.product_id
HAVING count(*) FILTER (WHERE l.unit_price <> p.price) > 0
ORDER BY l.product_id
"""


# ---------------------------------------------------------------------------
# Category reports


def top_categories_by_revenue(shop: Shop, n: int = 7, statuses=SETTLED_STATUSES) -> DataFrame:
    """The n categories with the most line revenue from settled orders."""
    top = top_n(category_revenue(shop, statuses), n, [F.desc("revenue"), F.asc("category_id")])
    named = with_attributes(top, "category_id", shop.categories, {"name": "category_name"}, bounded=True)
    return named.select("category_id", "category_name", "revenue").orderBy(F.desc("revenue"), "category_id")


TOP_CATEGORIES_BY_REVENUE_SQL = """
SELECT c.id AS category_id, c.name AS category_name, sum(l.subtotal) AS revenue
FROM shop_order_lines l
JOIN shop_orders o ON o.id = l.order_id
JOIN shop_products p ON p.id = l.product_id
JOIN shop_categories c ON c.id = p.category_id
WHERE o.status IN ('paid', 'shipped', 'delivered')
GROUP BY c.id, c.name
ORDER BY revenue DESC, c.id
LIMIT 7
"""


def category_stats(shop: Shop) -> DataFrame:
    """Per category: product count, exact rounded mean price and total stock."""
    per = shop.products.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("product_count"), mean_money("price").alias("avg_price"),
        F.sum("stock").alias("stock"))
    cats = shop.categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    out = cats.join(per, "category_id", "left").withColumn(
        "product_count", F.coalesce("product_count", F.lit(0).cast("bigint")))
    return (out.select("category_id", "category_name", "product_count", "avg_price", "stock")
            .orderBy(F.desc("product_count"), "category_id"))


CATEGORY_STATS_SQL = f"""
SELECT c.id AS category_id, c.name AS category_name, count(p.id) AS product_count,
       {_sql_mean('p.price')} AS avg_price, sum(p.stock) AS stock
FROM shop_categories c LEFT JOIN shop_products p ON p.category_id = c.id
GROUP BY c.id, c.name
ORDER BY product_count DESC, c.id
"""


def category_revenue_share(shop: Shop, statuses=None) -> DataFrame:
    """Each category's share of all counted line revenue, and whether it beats the mean."""
    rev = category_revenue(shop, statuses)
    stats = mean_stats(rev, "revenue")
    out = rev.select("category_id", "revenue",
                     (F.col("revenue").cast("double") / stats["s"].cast("double")).alias("share"),
                     exact_above_mean(rev, "revenue", stats).alias("above_mean"))
    return out.orderBy(F.desc("revenue"), "category_id")


CATEGORY_REVENUE_SHARE_SQL = """
WITH r AS (
  SELECT p.category_id, sum(l.subtotal) AS revenue
  FROM shop_order_lines l
  JOIN shop_orders o ON o.id = l.order_id AND o.status <> 'cancelled'
  JOIN shop_products p ON p.id = l.product_id
  JOIN shop_categories c ON c.id = p.category_id
  GROUP BY p.category_id),
t AS (SELECT sum(revenue) AS total, count(*) AS n FROM r)
SELECT r.category_id, r.revenue, CAST(r.revenue AS DOUBLE) / CAST(t.total AS DOUBLE) AS share,
       r.revenue * t.n > t.total AS above_mean
FROM r, t
ORDER BY r.revenue DESC, r.category_id
"""


def monthly_revenue_by_category(shop: Shop, statuses=SETTLED_STATUSES) -> DataFrame:
    """Settled line revenue, units and distinct orders per category and order month."""
    orders = (scoped_orders(shop.orders, statuses).where(F.col("created_at").isNotNull())
              .select(F.col("id").alias("order_id"), month_start("created_at").alias("month")))
    owners = present_in(shop.products.select(F.col("id").alias("product_id"), "category_id"), "category_id", shop.categories)
    lines = skew_safe_join(shop.order_items.select("order_id", "product_id", "quantity", "subtotal"), owners, "product_id",
                           salt_by=["order_id"])
    # The join by order leaves an order's lines together, so adding them up per category moves no row.
    per = spread_by(lines, "order_id").join(orders, "order_id").groupBy("order_id", "month", "category_id").agg(
        F.sum("subtotal").alias("revenue"), F.sum("quantity").alias("units"))
    agg = per.groupBy("category_id", "month").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("units").alias("units"),
        F.count(F.lit(1)).alias("orders"))
    named = with_attributes(agg, "category_id", shop.categories, {"name": "category_name"})
    return (named.select("category_id", "category_name", "month", "revenue", "units", "orders")
            .orderBy("month", "category_id"))


MONTHLY_REVENUE_BY_CATEGORY_SQL = """
SELECT p.category_id, c.name AS category_name, CAST(date_trunc('month', o.created_at) AS DATE) AS month,
       sum(l.subtotal) AS revenue, sum(l.quantity) AS units, count(DISTINCT o.id) AS orders
FROM shop_order_lines l
JOIN shop_orders o ON o.id = l.order_id
JOIN shop_products p ON p.id = l.product_id
JOIN shop_categories c ON c.id = p.category_id
WHERE o.status IN ('paid', 'shipped', 'delivered') AND o.created_at IS NOT NULL
GROUP BY 1, 2, 3
ORDER BY month, p.category_id
"""


def category_stats_by_status(shop: Shop) -> DataFrame:
    """Products and stock of every category, split into active, inactive and unknown ones."""
    flags = {"active": F.col("active"), "inactive": ~F.col("active"), "unknown": F.col("active").isNull()}
    counts = [F.count_if(flag).alias(f"{name}_products") for name, flag in flags.items()]
    stocks = [F.sum(F.when(flag, F.col("stock"))).alias(f"{name}_stock") for name, flag in flags.items()]
    per = shop.products.groupBy("category_id").agg(*counts, *stocks)
    categories = shop.categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    return categories.join(per, "category_id", "left").na.fill(0, [f"{name}_products" for name in flags]).orderBy("category_id")


CATEGORY_STATS_BY_STATUS_SQL = """
SELECT c.id AS category_id, c.name AS category_name, count(*) FILTER (WHERE p.active) AS active_products,
       count(*) FILTER (WHERE NOT p.active) AS inactive_products,
       count(p.id) FILTER (WHERE p.active IS NULL) AS unknown_products,
       sum(p.stock) FILTER (WHERE p.active) AS active_stock, sum(p.stock) FILTER (WHERE NOT p.active) AS inactive_stock,
       sum(p.stock) FILTER (WHERE p.active IS NULL) AS unknown_stock
FROM shop_categories c LEFT JOIN shop_products p ON p.category_id = c.id GROUP BY c.id, c.name ORDER BY c.id
"""


def stock_cover(shop: Shop, as_of: dt.date | str = AS_OF, days: int = 90) -> DataFrame:
    """How many days each product's stock lasts at its sales rate of the last ``days`` days; NULL if none was sold."""
    at = F.col("created_at")
    recent = scoped_orders(shop.orders, None).where((at >= lookback_cutoff(as_of, days)) & (at < lookback_cutoff(as_of, 0)))
    sold = (present_in(shop.order_items.select("order_id", "product_id", "quantity"), "order_id", recent)
            .groupBy("product_id").agg(F.sum("quantity").alias("units_sold")))
    units = F.coalesce("units_sold", F.lit(0)).alias("units_sold")
    days_left = F.col("stock").cast("double") * days / F.nullif("units_sold", F.lit(0))
    return (shop.products.select(F.col("id").alias("product_id"), "stock").join(sold, "product_id", "left")
            .select("product_id", "stock", units, days_left.alias("days_left")).orderBy("product_id"))


STOCK_COVER_SQL = """
WITH s AS (SELECT l.product_id, sum(l.quantity) AS units FROM shop_order_lines l JOIN shop_orders o ON o.id = l.order_id
           WHERE o.status <> 'cancelled' AND o.created_at >= TIMESTAMP '2025-10-23' AND o.created_at < TIMESTAMP '2026-01-21'
           GROUP BY l.product_id)
SELECT p.id AS product_id, p.stock, coalesce(s.units, 0) AS units_sold, p.stock::DOUBLE * 90 / s.units AS days_left
FROM shop_products p LEFT JOIN s ON s.product_id = p.id ORDER BY p.id
"""


# ---------------------------------------------------------------------------
# Customer reports


def _user_names(shop: Shop, df: DataFrame, cols: dict[str, str], bounded: bool = False) -> DataFrame:
    return with_attributes(df, "user_id", shop.users, cols, bounded=bounded)


def user_order_counts(shop: Shop, statuses=None) -> DataFrame:
    """Per user_id of an existing user: number of orders in scope."""
    agg = scoped_orders(shop.orders, statuses).groupBy("user_id").agg(F.count(F.lit(1)).alias("order_count"))
    return present_in(agg, "user_id", shop.users)


def frequent_users(shop: Shop, min_orders: int = 3) -> DataFrame:
    """Users with at least ``min_orders`` non-cancelled orders, most orders first."""
    kept = user_order_counts(shop).where(F.col("order_count") >= min_orders)
    named = _user_names(shop, kept, {"name": "user_name", "email": "email"})
    return named.select("user_id", "user_name", "email", "order_count").orderBy(F.desc("order_count"), "user_id")


FREQUENT_USERS_SQL = """
SELECT u.id AS user_id, u.name AS user_name, u.email, count(*) AS order_count
FROM shop_orders o JOIN shop_users u ON u.id = o.user_id
WHERE o.status <> 'cancelled'
GROUP BY u.id, u.name, u.email
HAVING count(*) >= 3
ORDER BY order_count DESC, u.id
"""


def inactive_users(shop: Shop, days: int = 90, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Users with no order at or after midnight ``days`` before ``as_of``.

    Any status counts as activity and there is no upper bound; an order
    without a time is not activity; users who never ordered are inactive.
    """
    recent = shop.orders.where(F.col("created_at") >= lookback_cutoff(as_of, days))
    users = shop.users.withColumnRenamed("id", "user_id")
    out = absent_from(users, "user_id", recent, "user_id")
    return out.select("user_id", F.col("name").alias("user_name"), "email").orderBy("user_id")


def _inactive_sql(cutoff: str) -> str:
    return f"""
SELECT u.id AS user_id, u.name AS user_name, u.email
FROM shop_users u
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o
                  WHERE o.user_id = u.id AND o.created_at >= TIMESTAMP '{cutoff}')
ORDER BY u.id
"""


INACTIVE_USERS_90D_SQL = _inactive_sql("2025-10-23 00:00:00")
INACTIVE_USERS_60D_SQL = _inactive_sql("2025-11-22 00:00:00")


def users_without_orders(shop: Shop) -> DataFrame:
    """Users who never placed an order of any status or date."""
    users = shop.users.withColumnRenamed("id", "user_id")
    out = absent_from(users, "user_id", shop.orders, "user_id")
    return out.select("user_id", F.col("name").alias("user_name"), "email").orderBy("user_id")


USERS_WITHOUT_ORDERS_SQL = """
SELECT u.id AS user_id, u.name AS user_name, u.email
FROM shop_users u
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.user_id = u.id)
ORDER BY u.id
"""


def user_spend(shop: Shop, statuses=None) -> DataFrame:
    """Per existing user: order count and summed header total in scope."""
    agg = scoped_orders(shop.orders, statuses).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total").alias("spend"))
    return present_in(agg, "user_id", shop.users)


def big_spenders(shop: Shop, min_spend: float | str = "500.00") -> DataFrame:
    """Users whose non-cancelled header totals sum to strictly more than ``min_spend``."""
    kept = user_spend(shop).where(F.col("spend") > F.lit(str(min_spend)).cast("decimal(22,2)"))
    named = _user_names(shop, kept, {"name": "user_name", "email": "email"})
    return named.select("user_id", "user_name", "email", "order_count", "spend").orderBy(F.desc("spend"), "user_id")


BIG_SPENDERS_SQL = """
WITH spent AS (
  SELECT user_id, count(*) AS order_count, sum(total) AS spend
  FROM shop_orders WHERE status IN ('pending', 'paid', 'shipped', 'delivered') GROUP BY user_id)
SELECT user_id, name AS user_name, email, order_count, spend
FROM spent JOIN shop_users ON id = user_id WHERE spend > 500 ORDER BY spend DESC, user_id
"""


def top_customers_by_spend(shop: Shop, n: int = 5) -> DataFrame:
    """The n users with the highest summed header totals over all their orders."""
    top = top_n(user_spend(shop, ALL), n, [F.desc("spend"), F.asc("user_id")])
    named = _user_names(shop, top, {"name": "user_name", "email": "email"}, bounded=True)
    return named.select("user_id", "user_name", "email", "order_count", "spend").orderBy(F.desc("spend"), "user_id")


TOP_CUSTOMERS_BY_SPEND_SQL = """
SELECT u.id AS user_id, u.name AS user_name, u.email, count(*) AS order_count, sum(o.total) AS spend
FROM shop_orders o JOIN shop_users u ON u.id = o.user_id
GROUP BY u.id, u.name, u.email
ORDER BY spend DESC, u.id
LIMIT 5
"""


def top_customers_by_orders(shop: Shop, n: int = 5) -> DataFrame:
    """The n users with the most non-cancelled orders (ties: lowest id)."""
    top = top_n(user_order_counts(shop), n, [F.desc("order_count"), F.asc("user_id")])
    named = _user_names(shop, top, {"name": "user_name"}, bounded=True)
    return named.select("user_id", "user_name", "order_count").orderBy(F.desc("order_count"), "user_id")


TOP_CUSTOMERS_BY_ORDERS_SQL = """
SELECT u.id AS user_id, u.name AS user_name, count(*) AS order_count
FROM shop_orders o JOIN shop_users u ON u.id = o.user_id
WHERE o.status <> 'cancelled'
GROUP BY u.id, u.name
ORDER BY order_count DESC, u.id
LIMIT 5
"""


def above_average_spenders(shop: Shop, statuses=None) -> DataFrame:
    """Users whose spend in scope is strictly above the exact mean spend of spenders."""
    spend = user_spend(shop, statuses).select("user_id", F.col("spend").alias("value"))
    stats = mean_stats(spend, "value", global_avg=mean_money("value", MONEY_SUM))
    kept = spend.where(exact_above_mean(spend, "value", stats))
    return (kept.select("user_id", "value", stats["global_avg"].alias("global_avg"))
            .orderBy(F.desc("value"), "user_id"))


ABOVE_AVERAGE_SPENDERS_SQL = """
WITH v AS (
  SELECT o.user_id, sum(o.total) AS value
  FROM shop_orders o
  WHERE o.status <> 'cancelled' AND o.user_id IN (SELECT id FROM shop_users)
  GROUP BY o.user_id),
t AS (SELECT sum(value) AS s, count(*) AS n FROM v)
SELECT v.user_id, v.value,
       CAST(((2 * CAST(t.s * 100 AS HUGEINT) + t.n) // (2 * t.n)) * 0.01 AS DECIMAL(22,2)) AS global_avg
FROM v, t
WHERE v.value * t.n > t.s
ORDER BY v.value DESC, v.user_id
"""


def customer_lifetime_summary(shop: Shop, as_of: dt.date | str = AS_OF, statuses=None) -> DataFrame:
    """Per user: orders, spend, line revenue, first/last order and days since the last.

    Lines are summed per order and orders per user before the joins, so no
    total is multiplied by the 1:N order-to-line join.
    """
    line_sum = shop.order_items.groupBy("order_id").agg(F.sum("subtotal").alias("line_sum"))
    orders = scoped_orders(shop.orders, statuses).select(
        F.col("id").alias("order_id"), "user_id", "total", "created_at")
    per_order = orders.join(line_sum, "order_id", "left")
    per_user = per_order.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("spend"),
        F.sum("line_sum").cast(MONEY_SUM).alias("line_revenue"),
        F.min("created_at").alias("first_order_at"), F.max("created_at").alias("last_order_at"))
    users = shop.users.select(F.col("id").alias("user_id"))
    out = users.join(per_user, "user_id", "left")
    return out.select(
        "user_id", F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"), "spend", "line_revenue",
        "first_order_at", "last_order_at",
        F.datediff(F.lit(str(as_of)).cast("date"), F.to_date("last_order_at")).alias("days_since_last"),
    ).orderBy("user_id")


CUSTOMER_LIFETIME_SUMMARY_SQL = """
WITH lr AS (SELECT order_id, sum(subtotal) AS s FROM shop_order_lines GROUP BY order_id),
per AS (
  SELECT o.user_id, count(*) AS orders, sum(o.total) AS spend, CAST(sum(lr.s) AS DECIMAL(22,2)) AS line_revenue,
         min(o.created_at) AS first_order_at, max(o.created_at) AS last_order_at
  FROM shop_orders o LEFT JOIN lr ON lr.order_id = o.id
  WHERE o.status <> 'cancelled'
  GROUP BY o.user_id)
SELECT u.id AS user_id, coalesce(per.orders, 0) AS orders, per.spend, per.line_revenue,
       per.first_order_at, per.last_order_at,
       CAST(DATE '2026-01-21' - CAST(per.last_order_at AS DATE) AS INTEGER) AS days_since_last
FROM shop_users u LEFT JOIN per ON per.user_id = u.id
ORDER BY u.id
"""


# ---------------------------------------------------------------------------
# Cohorts


def first_purchase_cohorts(shop: Shop, statuses=None) -> DataFrame:
    """Users counted by the month of their first non-cancelled, timed order."""
    firsts = (scoped_orders(shop.orders, statuses).where(F.col("created_at").isNotNull())
              .groupBy("user_id").agg(F.min("created_at").alias("first_at")))
    firsts = present_in(firsts, "user_id", shop.users)
    return (firsts.groupBy(month_start("first_at").alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("user_count")).orderBy("cohort_month"))


FIRST_PURCHASE_COHORTS_SQL = """
SELECT CAST(date_trunc('month', first_at) AS DATE) AS cohort_month, count(*) AS user_count
FROM (SELECT o.user_id, min(o.created_at) AS first_at
      FROM shop_orders o
      WHERE o.status <> 'cancelled' AND o.created_at IS NOT NULL
        AND o.user_id IN (SELECT id FROM shop_users)
      GROUP BY o.user_id) f
GROUP BY 1
ORDER BY 1
"""


def cohort_retention(shop: Shop, statuses=None) -> DataFrame:
    """Of the users who first bought in a month, how many bought again in each later month.

    A user's orders shrink to the set of months with one before they are
    shuffled, so a very active user weighs no more than others.
    """
    orders = scoped_orders(shop.orders, statuses).where(F.col("created_at").isNotNull())
    months = orders.groupBy("user_id").agg(F.collect_set(month_start("created_at")).alias("months"))
    active = (present_in(months, "user_id", shop.users)
              .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
              .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_users")))
    later = (12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")).alias("months_later")
    everyone = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return (active.select("cohort_month", later, everyone.alias("cohort_users"), "active_users")
            .withColumn("retention", F.col("active_users") / F.col("cohort_users")).orderBy("cohort_month", "months_later"))


COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', created_at) AS DATE) AS month FROM shop_orders
           WHERE status <> 'cancelled' AND created_at IS NOT NULL AND user_id IN (SELECT id FROM shop_users)),
f AS (SELECT user_id, min(month) AS cohort_month FROM m GROUP BY user_id),
n AS (SELECT cohort_month, count(*) AS cohort_users FROM f GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, cohort_users,
       count(*) AS active_users, count(*)::DOUBLE / cohort_users AS retention
FROM m JOIN f USING (user_id) JOIN n USING (cohort_month) GROUP BY cohort_month, month, cohort_users
ORDER BY cohort_month, months_later
"""


def signup_cohorts(shop: Shop) -> DataFrame:
    """Users counted by month of registration; an unknown date is its own row."""
    return (shop.users.groupBy(month_start("created_at").alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("user_count")).orderBy(F.asc_nulls_last("cohort_month")))


SIGNUP_COHORTS_SQL = """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS cohort_month, count(*) AS user_count
FROM shop_users
GROUP BY 1
ORDER BY 1 NULLS LAST
"""


def repeat_buyer_rate_by_cohort(shop: Shop, min_orders: int = 3, statuses=None) -> DataFrame:
    """Per first-purchase month: buyers, buyers with ``min_orders``+ orders, and the rate."""
    per = (scoped_orders(shop.orders, statuses).where(F.col("created_at").isNotNull())
           .groupBy("user_id").agg(F.min("created_at").alias("first_at"), F.count(F.lit(1)).alias("n")))
    per = present_in(per, "user_id", shop.users)
    agg = per.groupBy(month_start("first_at").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("n") >= min_orders).alias("repeat_buyers"))
    return (agg.withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))
            .orderBy("cohort_month"))


REPEAT_BUYER_RATE_BY_COHORT_SQL = """
WITH u AS (
  SELECT o.user_id, min(o.created_at) AS first_at, count(*) AS n
  FROM shop_orders o
  WHERE o.status <> 'cancelled' AND o.created_at IS NOT NULL
    AND o.user_id IN (SELECT id FROM shop_users)
  GROUP BY o.user_id)
SELECT CAST(date_trunc('month', first_at) AS DATE) AS cohort_month, count(*) AS buyers,
       count(*) FILTER (WHERE n >= 3) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE n >= 3) AS DOUBLE) / count(*) AS repeat_rate
FROM u
GROUP BY 1
ORDER BY 1
"""


# ---------------------------------------------------------------------------
# Order metrics over the header table


def order_metrics(orders: DataFrame, by: Sequence[str] = ("user_id",),
                  start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    """Count, exact sum and rounded mean of header totals per ``by`` columns.

    ``by`` may name ``user_id`` and/or ``order_day``.  ``start``/``end``
    (inclusive dates) filter before grouping, written as timestamp bounds so
    the filter reaches the Parquet scan.
    """
    df = orders
    if start is not None:
        df = df.where(F.col("created_at") >= ntz(f"{start} 00:00:00"))
    if end is not None:
        nxt = dt.date.fromisoformat(str(end)) + dt.timedelta(days=1)
        df = df.where(F.col("created_at") < ntz(f"{nxt} 00:00:00"))
    if "order_day" in by:
        df = df.withColumn("order_day", day_of("created_at"))
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("order_count"), F.sum("total").alias("amount"),
                              mean_money("total").alias("avg_amount"))
    return agg.orderBy(*[F.asc_nulls_last(c) for c in by])


ORDER_METRICS_BY_CUSTOMER_SQL = f"""
SELECT user_id, count(*) AS order_count, sum(total) AS amount, {_sql_mean('total')} AS avg_amount
FROM shop_orders GROUP BY user_id ORDER BY user_id
"""

ORDER_METRICS_BY_DAY_SQL = f"""
SELECT CAST(created_at AS DATE) AS order_day, count(*) AS order_count, sum(total) AS amount,
       {_sql_mean('total')} AS avg_amount
FROM shop_orders
WHERE CAST(created_at AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY 1 ORDER BY 1
"""

ORDER_METRICS_BY_CUSTOMER_DAY_SQL = f"""
SELECT user_id, CAST(created_at AS DATE) AS order_day, count(*) AS order_count, sum(total) AS amount,
       {_sql_mean('total')} AS avg_amount
FROM shop_orders GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST
"""


def qualifying_customers(orders: DataFrame, min_orders: int | None = 2,
                         min_spend: float | str | None = "200.00") -> DataFrame:
    """Customers with at least ``min_orders`` orders or spend above ``min_spend``.

    ``None`` switches a test off; with both off every customer qualifies.
    """
    agg = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("order_count"), F.sum("total").alias("amount"))
    tests = []
    if min_orders is not None:
        tests.append(F.col("order_count") >= min_orders)
    if min_spend is not None:
        tests.append(F.col("amount") > F.lit(str(min_spend)).cast("decimal(22,2)"))
    if tests:
        cond = tests[0]
        for t in tests[1:]:
            cond = cond | t
        agg = agg.where(cond)
    return agg.orderBy("user_id")


QUALIFYING_CUSTOMERS_SQL = """
SELECT user_id, count(*) AS order_count, sum(total) AS amount
FROM shop_orders
GROUP BY user_id
HAVING count(*) >= 2 OR sum(total) > 200
ORDER BY user_id
"""


def sales_by_status(shop: Shop) -> DataFrame:
    """Order count, summed and mean header total per status that occurs."""
    agg = shop.orders.groupBy("status").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total").alias("amount"),
        mean_money("total").alias("avg_amount"))
    return agg.orderBy(F.desc("order_count"), "status")


SALES_BY_STATUS_SQL = f"""
SELECT status, count(*) AS order_count, sum(total) AS amount, {_sql_mean('total')} AS avg_amount
FROM shop_orders GROUP BY status ORDER BY order_count DESC, status
"""


def status_counts_by_month(shop: Shop) -> DataFrame:
    """Orders and header amount per calendar month and status (the status funnel)."""
    agg = (shop.orders.where(F.col("created_at").isNotNull())
           .groupBy(month_start("created_at").alias("month"), "status")
           .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total").alias("amount")))
    return agg.orderBy("month", "status")


STATUS_COUNTS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, status, count(*) AS order_count,
       sum(total) AS amount
FROM shop_orders WHERE created_at IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""


def approx_distinct_buyers_by_month(shop: Shop, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per order month (all statuses).

    A fixed-size sketch per month merges map-side, so the cost does not grow
    with the number of buyers; ``rsd`` 1% keeps estimates well inside 5%.
    """
    agg = (shop.orders.where(F.col("created_at").isNotNull())
           .groupBy(month_start("created_at").alias("month"))
           .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("buyers_estimate")))
    return agg.orderBy("month")

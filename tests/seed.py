"""Small shops built in the tests, with results worked out by hand.

The seed has five categories, six users, sixteen products, five orders and
ten order lines.  Names, emails and password hashes are invented for the
tests; only the figures matter.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.schemas import CATEGORIES, ORDER_ITEMS, ORDERS, PRODUCTS, USERS
from ledgerlens.sources.tables import Shop

NOW = dt.datetime(2026, 1, 21, 12, 0, 0)

CATEGORY_ROWS = [(1, "Boats"), (2, "Seeds"), (3, "Maps"), (4, "Kites"), (5, "Clay")]

PRODUCT_ROWS = [
    (1, "P-01", "Red canoe", "1299.99", 50, 1), (2, "P-02", "Blue kayak", "29.99", 200, 1),
    (3, "P-03", "Oak paddle", "89.99", 75, 1), (4, "P-04", "River raft", "399.99", 30, 1),
    (5, "P-05", "Dry bag", "59.99", 100, 1), (6, "P-06", "Basil", "19.99", 500, 2),
    (7, "P-07", "Thyme", "49.99", 200, 2), (8, "P-08", "Poppy", "39.99", 150, 2),
    (9, "P-09", "Sunflower", "69.99", 100, 2), (10, "P-10", "Mint", "14.99", 300, 2),
    (11, "P-11", "Harbour chart", "34.99", 80, 3), (12, "P-12", "World map", "249.99", 25, 3),
    (13, "P-13", "Trail map", "24.99", 120, 3), (14, "P-14", "Star chart", "19.99", 200, 3),
    (15, "P-15", "City plan", "44.99", 60, 3), (16, "P-16", "Paper boat", "0.00", 0, 1),
]

SEED_ORDERS = [(1, 1, "1389.97", "delivered"), (2, 2, "69.98", "shipped"), (3, 3, "284.98", "paid"),
               (4, 4, "99.98", "pending"), (5, 5, "1299.99", "paid")]
SEED_LINES = [(1, 1, 1, "1299.99"), (1, 2, 1, "29.99"), (1, 3, 1, "89.99"), (2, 6, 2, "19.99"),
              (2, 5, 1, "59.99"), (3, 12, 1, "249.99"), (3, 11, 1, "34.99"), (4, 7, 1, "49.99"),
              (4, 8, 1, "39.99"), (5, 1, 1, "1299.99")]

# Boundary orders: (id, user_id, total, status, created_at).
BOUNDARY_ORDERS = [
    (1, 1, "200.00", "delivered", dt.datetime(2026, 1, 10, 9)),
    (2, 1, "200.00", "paid", dt.datetime(2025, 12, 1, 9)),
    (3, 1, "100.00", "pending", dt.datetime(2025, 6, 1, 9)),
    (4, 2, "300.00", "shipped", dt.datetime(2025, 10, 23, 0, 0, 0)),
    (5, 2, "200.01", "paid", dt.datetime(2025, 3, 1, 9)),
    (6, 2, "900.00", "cancelled", dt.datetime(2025, 2, 1, 9)),
    (7, 3, "50.00", "paid", dt.datetime(2025, 10, 22, 23, 59, 59)),
    (8, 4, "700.00", "cancelled", dt.datetime(2026, 1, 20, 9)),
    (9, 5, "10.00", "paid", None),
]
BOUNDARY_LINES = [(1, 2, 1, "200.00"), (3, 6, 1, "100.00"), (6, 1, 1, "900.00")]


def _df(spark: SparkSession, rows: list[tuple], schema) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def users(spark: SparkSession) -> DataFrame:
    long_name = "N" * 100  # exactly at the 100-character limit
    rows = [(i, f"user{i}@example.test", f"User {i}", f"hash{i}", True, NOW, NOW) for i in range(1, 6)]
    rows.append((6, "a" * 240 + "@example.test", long_name, "hash6", True, NOW, NOW))
    return _df(spark, rows, USERS.schema)


def categories(spark: SparkSession) -> DataFrame:
    return _df(spark, [(i, n, None, NOW) for i, n in CATEGORY_ROWS], CATEGORIES.schema)


def products(spark: SparkSession, rows=PRODUCT_ROWS) -> DataFrame:
    data = [(i, code, name, None if i == 16 else f"about {name}", D(price), stock, cat, True, NOW)
            for i, code, name, price, stock, cat in rows]
    return _df(spark, data, PRODUCTS.schema)


def orders(spark: SparkSession, rows) -> DataFrame:
    data = []
    for r in rows:
        oid, uid, total, status = r[:4]
        created = r[4] if len(r) > 4 else NOW
        data.append((oid, uid, D(total), status, created, created))
    return _df(spark, data, ORDERS.schema)


def lines(spark: SparkSession, rows) -> DataFrame:
    data = [(i + 1, o, p, q, D(price), D(price) * q) for i, (o, p, q, price) in enumerate(rows)]
    return _df(spark, data, ORDER_ITEMS.schema)


def seed_shop(spark: SparkSession) -> Shop:
    return Shop(categories(spark), users(spark), products(spark), orders(spark, SEED_ORDERS),
                lines(spark, SEED_LINES))


def boundary_shop(spark: SparkSession) -> Shop:
    return Shop(categories(spark), users(spark), products(spark), orders(spark, BOUNDARY_ORDERS),
                lines(spark, BOUNDARY_LINES))


MINI_SCHEMA = "user_id string, id long, total decimal(12,2), created_at timestamp_ntz"


def mini_table(spark: SparkSession, which: str) -> DataFrame:
    """The two six-order tables worked by hand (customer plays user_id)."""
    a = [("A", 101, "250", "2026-01-01"), ("A", 102, "100", "2026-01-03"), ("B", 103, "80", "2026-01-03"),
         ("C", 104, "300", "2026-01-04"), ("B", 105, "120", "2026-01-05"), ("A", 106, "60", "2026-01-06")]
    b = [("A", 101, "20.00", "2024-01-03"), ("A", 102, "35.50", "2024-01-08"), ("B", 103, "15.00", "2024-01-10"),
         ("B", 104, "55.00", "2024-01-12"), ("C", 105, "20.00", "2024-01-15"), ("A", 106, "10.00", "2024-01-20")]
    rows = [(c, i, D(t), dt.datetime.fromisoformat(d)) for c, i, t, d in (a if which == "A" else b)]
    return spark.createDataFrame(rows, MINI_SCHEMA)

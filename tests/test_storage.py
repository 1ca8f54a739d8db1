"""Writers and schema checks: round trips in fresh folders."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq

import seed
from ledgerlens.plans import quality as Q
from ledgerlens.session import fresh_workspace
from ledgerlens.sources import storage as S
from ledgerlens.sources.tables import load_shop


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_order_layout_round_trip(spark, sf01):
    orders = load_shop(spark, sf01).orders
    folder = fresh_workspace(spark, "test-layout") + "/orders"
    S.write_order_layout(orders, folder)
    back = S.read_order_layout(spark, folder)
    assert back.schema == orders.schema
    assert back.exceptAll(orders).count() == 0 and orders.exceptAll(back).count() == 0
    statuses = sorted(os.path.basename(p) for p in glob.glob(_local(folder) + "/status=*"))
    assert statuses == ["status=cancelled", "status=delivered", "status=paid", "status=pending", "status=shipped"]
    for f in glob.glob(_local(folder) + "/status=*/*.parquet"):
        users = pq.read_table(f, columns=["user_id"]).column("user_id").to_pylist()
        assert users == sorted(users)


def test_reload_writes_only_clean_tables(spark):
    shop = seed.seed_shop(spark)
    folder = fresh_workspace(spark, "test-reload")
    got = {r.table_name: (r.rows_read, r.bad_rows, r.written, r.rows_written)
           for r in S.reload_tables(spark, shop.by_name(), "shop_test_clean", folder + "/w").collect()}
    assert got == {"categories": (5, 0, True, 5), "users": (6, 0, True, 6), "products": (16, 0, True, 16),
                   "orders": (5, 0, True, 5), "order_items": (10, 0, True, 10)}
    assert spark.sql("DESCRIBE TABLE EXTENDED shop_test_clean.orders").where("col_name = 'Comment'").count() == 1
    assert spark.table("shop_test_clean.orders").inputFiles()
    # Break one category name: categories are refused and so is everything below them.
    from pyspark.sql import functions as F
    bad = shop._replace(categories=shop.categories.withColumn(
        "name", F.when(F.col("id") == 5, F.lit("Seeds")).otherwise(F.col("name"))))
    got = {r.table_name: (r.bad_rows, r.written)
           for r in S.reload_tables(spark, bad.by_name(), "shop_test_dirty", folder + "/w2").collect()}
    assert got == {"categories": (2, False), "users": (0, True), "products": (16, False),
                   "orders": (0, True), "order_items": (10, False)}
    dropped = S.reload_tables(spark, shop.by_name(), "shop_test_dirty", folder + "/w2", drop_only=True)
    assert dropped.where("written").count() == 0
    assert not spark.catalog.tableExists("shop_test_dirty.users")


def test_schema_check_reports_mismatches(spark, sf001):
    ok = Q.check_table_schemas(spark, sf001)
    assert ok.where("NOT ok").count() == 0
    folder = fresh_workspace(spark, "test-schema")
    spark.read.parquet(f"{sf001}/shop_categories.parquet").selectExpr(
        "CAST(id AS int) AS id", "name", "created_at", "1 AS extra").write.parquet(folder + "/shop_categories.parquet")
    got = {(r.column_name, r.declared_type, r.found_type, r.ok)
           for r in Q.check_table_schemas(spark, folder, ["shop_categories"]).collect()}
    assert got == {("id", "bigint", "int", False), ("name", "string", "string", True),
                   ("description", "string", None, False), ("created_at", "timestamp_ntz", "timestamp_ntz", True),
                   ("extra", None, "int", False)}


def test_stored_violations_on_made_up_rows(spark):
    from decimal import Decimal as Dec
    shop = seed.seed_shop(spark)
    more = seed.lines(spark, seed.SEED_LINES + [(1, 1, 0, "5.00"), (9, 99, 1, "1.00")])
    from pyspark.sql import functions as F
    more = more.withColumn("subtotal", F.when(F.col("id") == 2, F.lit(Dec("1.00"))).otherwise(F.col("subtotal")))
    got = sorted((r.rule, r.column_name, r.row_id)
                 for r in Q.stored_table_violations(shop._replace(order_items=more)).collect())
    assert got == [("duplicate", "order_id,product_id", 1), ("duplicate", "order_id,product_id", 11),
                   ("generated", "subtotal", 2), ("no_parent", "order_id", 12), ("no_parent", "product_id", 12),
                   ("out_of_range", "quantity", 11)]

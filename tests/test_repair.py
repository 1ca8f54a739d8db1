"""Repair of the stored tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import seed
from ledgerlens.plans.quality import stored_table_violations
from ledgerlens.plans.repair import repair
from ledgerlens.session import fresh_workspace
from ledgerlens.sources.schemas import STORED_SPECS
from ledgerlens.sources.tables import Shop, load_shop


def repaired(spark, folder: str, kind: str = "clean") -> Shop:
    return Shop(*(spark.read.schema(spec.schema).parquet(f"{folder}/{kind}/{spec.name}") for spec in STORED_SPECS))


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_a_second_repair_removes_nothing(spark, request, where):
    shop, folder = load_shop(spark, request.getfixturevalue(where)), fresh_workspace(spark, "test-repair")
    assert repair(shop, folder).count() > 0
    clean, removed = repaired(spark, folder), repaired(spark, folder, "removed")
    assert stored_table_violations(clean).count() == 0
    for stored, kept, gone in zip(shop, clean, removed):
        assert stored.exceptAll(kept.unionAll(gone)).isEmpty() and stored.count() == kept.count() + gone.count()
    assert repair(clean, fresh_workspace(spark, "test-repair")).count() == 0


def test_removals_spread_to_all_rows_below(spark):
    shop = seed.seed_shop(spark)
    nameless = shop._replace(categories=shop.categories.withColumn("name", F.when(F.col("id") != 1, F.col("name"))),
                             users=shop.users.withColumn("email", F.when(F.col("id") <= 2, "same@example.test").otherwise(F.col("email"))))
    found = {(row.table_name, row.row_id) for row in repair(nameless, fresh_workspace(spark, "test-repair")).collect()}
    products = {row.id for row in shop.products.where("category_id = 1").collect()}
    lines = {row.id for row in shop.order_items.collect() if row.product_id in products or row.order_id == 2}
    assert found == {("categories", 1), ("users", 2), ("orders", 2), *(("products", i) for i in products),
                     *(("order_items", i) for i in lines)}


def test_empty_tables(spark):
    shop = Shop(*(table.limit(0) for table in seed.seed_shop(spark)))
    assert repair(shop, fresh_workspace(spark, "test-repair")).collect() == []

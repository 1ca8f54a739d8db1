"""A stored daily sales summary per category that follows the live shop tables.

The summary is kept in runs.  A run holds only the days it has changed, each
with all its rows, and a day's figures are those of the last run that has it.
So a refresh reads and writes a few days, never disturbs a reader, and can be
repeated after a stop.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import day_of
from ledgerlens.functions.money import MONEY_SUM
from ledgerlens.operators.patterns import present_in, skew_safe_join, spread_by
from ledgerlens.sources.schemas import CANCELLED, STORED_SPECS
from ledgerlens.sources.tables import Shop
from ledgerlens.sources.versions import ROWS, Version, read

FIGURES = ("orders", "buyers", "units", "revenue")
SUMMARY_SCHEMA = ("day date, category_id long, orders long, buyers long, units long, revenue decimal(22,2), "
                  "changed boolean, run int")


def _counted(orders: DataFrame) -> DataFrame:
    """Dated orders that are not cancelled: order_id, user_id, day."""
    return orders.where((F.col("status") != CANCELLED) & F.col("created_at").isNotNull()).select(
        F.col("id").alias("order_id"), "user_id", day_of("created_at").alias("day"))


def daily_sales(shop: Shop, days: DataFrame | None = None) -> DataFrame:
    """Orders, buyers, units and revenue per day and category, of all days or of those in ``days``."""
    orders = _counted(shop.orders)
    lines = shop.order_items.select("order_id", "product_id", "quantity", "subtotal")
    if days is not None:
        orders = orders.join(days, "day", "left_semi")
        lines = lines.join(orders.select("order_id"), "order_id", "left_semi")
    owners = present_in(shop.products.select(F.col("id").alias("product_id"), "category_id"), "category_id", shop.categories)
    owned = skew_safe_join(lines, owners, "product_id", salt_by=["order_id"])
    sold = spread_by(owned, "order_id").join(orders, "order_id")
    per_order = sold.groupBy("order_id", "user_id", "day", "category_id").agg(
        F.sum("quantity").alias("units"), F.sum("subtotal").alias("revenue"))
    buyer = ["user_id", "day", "category_id"]
    per_buyer = spread_by(per_order, *buyer).groupBy(*buyer).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    return per_buyer.groupBy("day", "category_id").agg(
        F.sum("orders").alias("orders"), F.count("user_id").alias("buyers"), F.sum("units").alias("units"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"))


def start_summary(shop: Shop, folder: str) -> None:
    """Store the summary of all days as run 0."""
    daily_sales(shop).withColumn("changed", F.lit(True)).write.parquet(f"{folder}/run=0")


def read_summary(spark: SparkSession, folder: str, run: int) -> DataFrame:
    """The summary as it was after ``run``; ``changed`` marks the rows that this run made or altered."""
    rows = spark.read.schema(SUMMARY_SCHEMA).parquet(folder).where(F.col("run") <= run)
    last = rows.groupBy("day").agg(F.max("run").alias("run"))
    return rows.join(last, ["day", "run"], "left_semi").select(
        "day", "category_id", *FIGURES, (F.col("changed") & (F.col("run") == run)).alias("changed"))


def touched_days(before: Version, after: Version, grown: Shop) -> DataFrame:
    """Days of orders with a line that is new or whose order or product is new."""
    spark = grown.orders.sparkSession
    schemas = {spec.name: spec.schema for spec in STORED_SPECS}

    def added(table: str) -> DataFrame:
        paths = set(after.paths(table, ROWS)) - set(before.paths(table, ROWS))
        return spark.read.schema(schemas[table]).parquet(*sorted(paths)) if paths else spark.createDataFrame([], schemas[table])

    lines = grown.order_items
    touched = [added("order_items").select("order_id"), added("orders").select(F.col("id").alias("order_id")),
               present_in(lines.select("order_id", "product_id"), "product_id", added("products")).select("order_id")]
    orders = reduce(DataFrame.union, touched).distinct()
    return _counted(grown.orders).join(orders, "order_id", "left_semi").select("day").distinct()


def refresh_summary(spark: SparkSession, folder: str, before: Version, after: Version, run: int) -> DataFrame:
    """Bring the summary, made for version ``before`` of the shop, up to date with ``after``; returns all of it.

    Between the versions rows were only appended.  Days that a new row touches
    are added up again, and those with a changed row are written as ``run``.
    """
    grown, work = read(spark, after), f"{folder}/work/{uuid.uuid4()}"
    touched_days(before, after, grown).write.parquet(f"{work}/days")
    days = spark.read.schema("day date").parquet(f"{work}/days")
    old = read_summary(spark, f"{folder}/summary", run - 1).select("day", "category_id", F.struct(*FIGURES).alias("old"))
    new = daily_sales(grown, days).join(old, ["day", "category_id"], "left")
    marked = new.withColumn("changed", ~F.struct(*FIGURES).eqNullSafe(F.col("old"))).drop("old")
    marked.write.parquet(f"{work}/rows")
    marked = spark.read.schema(marked.schema).parquet(f"{work}/rows")
    marked.join(marked.where("changed").select("day").distinct(), "day", "left_semi").write.mode("overwrite").parquet(
        f"{folder}/summary/run={run}")
    return read_summary(spark, f"{folder}/summary", run)

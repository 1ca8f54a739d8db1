"""Writers: the order layout, catalog tables and the validated rebuild.

The stored snapshot is Parquet.  Lookups by status and by user are made cheap
by layout rather than indexes: orders are written partitioned by status (a
status filter prunes whole folders) and range-partitioned and sorted on
``user_id`` inside each status, so every file covers a narrow user range and
Parquet row-group statistics skip the rest.  The range key ends with the
order id, so even a user holding a large share of all orders is split
across several files and tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.rules import row_counts
from ledgerlens.session import fresh_workspace
from ledgerlens.sources.schemas import ORDERS, STORED_SPECS, TableSpec

PARTITION_COLUMNS = {"orders": ("status",)}


def write_order_layout(orders: DataFrame, path: str) -> None:
    """Write orders partitioned by status, sorted by user within each file."""
    (orders.repartitionByRange("status", "user_id", "id")
     .sortWithinPartitions("status", "user_id", "id")
     .write.mode("errorifexists").partitionBy("status").parquet(path))


def read_order_layout(spark: SparkSession, path: str) -> DataFrame:
    """Read a status-partitioned order folder back with the declared types and column order."""
    return spark.read.schema(ORDERS.schema).parquet(path).select(*[f.name for f in ORDERS.schema.fields])


def table_ddl(database: str, spec: TableSpec) -> str:
    """CREATE TABLE statement with declared types, partitioning and description."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
    parts = PARTITION_COLUMNS.get(spec.name)
    partitioned = f" PARTITIONED BY ({', '.join(parts)})" if parts else ""
    comment = spec.description.replace("'", "\\'")
    return f"CREATE TABLE {database}.{spec.name} ({cols}) USING parquet{partitioned} COMMENT '{comment}'"


def drop_tables(spark: SparkSession, database: str) -> None:
    """Drop the five tables, children first."""
    for spec in reversed(STORED_SPECS):
        spark.sql(f"DROP TABLE IF EXISTS {database}.{spec.name}")


RELOAD_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("rows_read", T.LongType()),
    T.StructField("bad_rows", T.LongType()), T.StructField("written", T.BooleanType()),
    T.StructField("rows_written", T.LongType())])


def reload_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str, location: str,
                  drop_only: bool = False) -> DataFrame:
    """Drop and rebuild the shop tables in ``database``, writing only tables that pass every rule.

    Tables are handled parents first.  A foreign key counts as broken when
    its parent table was not written, so a rejected parent also keeps its
    children out.  Returns one row per table; with ``drop_only`` the run
    stops after the drop and reports nothing written.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    drop_tables(spark, database)
    rows = []
    if drop_only:
        return spark.createDataFrame([(s.name, 0, 0, False, 0) for s in STORED_SPECS], RELOAD_SCHEMA)
    folder = fresh_workspace(spark, "offending-keys")
    written: dict[str, DataFrame] = {}
    for spec in STORED_SPECS:
        df = tables[spec.name]
        parents = {fk.parent: written.get(fk.parent) for fk in spec.foreign_keys}
        total, bad = row_counts(df, spec, parents, folder)
        ok = bad == 0
        count = 0
        if ok:
            spark.sql(table_ddl(database, spec))
            name = f"{database}.{spec.name}"
            df.select(*spark.table(name).columns).write.insertInto(name)
            back = spark.table(name)
            count = back.count()
            written[spec.name] = back.select("id")
        rows.append((spec.name, total, bad, ok, count))
    return spark.createDataFrame(rows, RELOAD_SCHEMA)


WRITE_ORDER_LAYOUT_SQL = """
SELECT status, count(*) AS row_count FROM shop_orders GROUP BY status ORDER BY status
"""

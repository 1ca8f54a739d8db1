"""Live shop tables: appends and deletes that take effect together or not at all.

Rows that readers may be using are never touched.  An update writes new rows
and the ids of removed ones to folders of its own, and then one small file, a
version, that lists all folders the tables consist of.  Spark marks a finished
write with ``_SUCCESS``; the highest version that has the mark is the state of
the shop.  An update that stops before leaves the old state, and its folders
are never listed.  One update runs at a time; any number of readers may keep
an older version meanwhile.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.schemas import STORED_SPECS
from ledgerlens.sources.tables import Shop

#: What a folder of a version holds: rows of a table, ids deleted from it, or what has been decided about its input.
ROWS, DELETED, DECIDED = "rows", "deleted", "decided"


class Part(NamedTuple):
    """A folder that belongs to a version; ``last_id`` is the highest id given to rows in it."""

    table_name: str
    kind: str
    path: str
    last_id: int | None = None


class Version(NamedTuple):
    number: int
    parts: tuple[Part, ...]

    def paths(self, table: str, kind: str) -> list[str]:
        return [part.path for part in self.parts if (part.table_name, part.kind) == (table, kind)]

    def last_ids(self) -> dict[str, int]:
        """The last id given out in each table; deleted rows count, so that no id is used twice."""
        ids: dict[str, int] = {}
        for part in self.parts:
            if part.last_id is not None:
                ids[part.table_name] = max(part.last_id, ids.get(part.table_name, 0))
        return ids


def publish(spark: SparkSession, folder: str, number: int, parts: Iterable[Part]) -> Version:
    """Make ``parts`` the state of the shop, as version ``number``."""
    version = Version(number, tuple(parts))
    listing = spark.createDataFrame(list(version.parts), "table_name string, kind string, path string, last_id long")
    listing.coalesce(1).write.json(f"{folder}/versions/{number:010d}-{uuid.uuid4()}")
    return version


def start(spark: SparkSession, folder: str, stored: dict[str, str]) -> Version:
    """Version 0: the tables as they are stored, given by logical name and path.  No row is copied."""
    schemas = {spec.name: spec.schema for spec in STORED_SPECS}
    last = {name: spark.read.schema(schemas[name]).parquet(path).agg(F.max("id")).first()[0] for name, path in stored.items()}
    return publish(spark, folder, 0, [Part(name, ROWS, path, last[name] or 0) for name, path in stored.items()])


def latest(spark: SparkSession, folder: str) -> Version:
    """The current state of the shop."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    marks = hadoop.Path(f"{folder}/versions/*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    if not found:
        raise FileNotFoundError(f"{folder} holds no shop tables yet")
    newest = max((status.getPath().getParent() for status in found), key=lambda path: path.getName())
    rows = spark.read.schema("table_name string, kind string, path string, last_id long").json(newest.toString()).collect()
    return Version(int(newest.getName().split("-")[0]), tuple(Part(*row) for row in rows))


def read(spark: SparkSession, version: Version) -> Shop:
    """The five tables of a version.  Lines go with their order."""
    deleted = {spec.name: version.paths(spec.name, DELETED) for spec in STORED_SPECS}

    def table(name: str, schema) -> DataFrame:
        rows = spark.read.schema(schema).parquet(*version.paths(name, ROWS))
        key, owner = ("order_id", "orders") if name == "order_items" else ("id", name)
        if not deleted[owner]:
            return rows
        gone = spark.read.schema("id long").parquet(*deleted[owner]).withColumnRenamed("id", key)
        return rows.join(gone, key, "left_anti").select(*schema.names)

    return Shop(*(table(spec.name, spec.schema) for spec in STORED_SPECS))


def undecided(rows: DataFrame, version: Version, table: str, key: str) -> DataFrame:
    """The input rows for ``table`` whose ``key`` no earlier update has decided."""
    spark, done = rows.sparkSession, version.paths(table, DECIDED)
    if not done:
        return rows
    return rows.join(spark.read.parquet(*done).select(key).distinct(), key, "left_anti").select(*rows.columns)


def compact(spark: SparkSession, folder: str) -> Version:
    """Write every table that has lost rows or grown into one folder, and publish it as the next version.

    The result is the same shop, read without the joins that leave deleted rows out.
    """
    version, run = latest(spark, folder), f"{folder}/runs/{uuid.uuid4()}"
    last_ids, parts = version.last_ids(), [part for part in version.parts if part.kind == DECIDED]
    shop = read(spark, version).by_name()
    for spec in STORED_SPECS:
        path = f"{run}/{ROWS}/{spec.name}"
        shop[spec.name].write.parquet(path)
        parts.append(Part(spec.name, ROWS, path, last_ids[spec.name]))
    return publish(spark, folder, version.number + 1, parts)


def all_rows(shop: Shop) -> DataFrame:
    """Every row of the five tables in one listing: table, id, parent, label, amount and creation time."""
    columns = {"categories": (None, "name", None, "created_at"), "users": (None, "email", None, "created_at"),
               "products": ("category_id", "code", "price", "created_at"),
               "orders": ("user_id", "status", "total", "created_at"), "order_items": ("order_id", None, "subtotal", None)}
    types = {"parent_id": "bigint", "label": "string", "amount": "decimal(12,2)", "created_at": "timestamp_ntz"}

    def listed(name: str) -> DataFrame:
        values = [(F.lit(None) if source is None else F.col(source)).cast(kind).alias(out)
                  for source, (out, kind) in zip(columns[name], types.items())]
        return shop.by_name()[name].select(F.lit(name).alias("table_name"), "id", *values)

    return reduce(DataFrame.unionByName, map(listed, columns))

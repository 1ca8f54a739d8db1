"""Readers for the shop snapshot and its intake tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.schemas import DECLARED, STORED_SPECS


def table_path(root: str, file: str) -> str:
    return f"{root.rstrip('/')}/{file}.parquet"


def read_table(spark: SparkSession, root: str, file: str) -> DataFrame:
    """Read one input table under its declared schema (nothing is inferred)."""
    return spark.read.schema(DECLARED[file]).parquet(table_path(root, file))


class Shop(NamedTuple):
    """The five stored tables, as DataFrames, under their logical names."""

    categories: DataFrame
    users: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return dict(self._asdict())


def load_shop(spark: SparkSession, root: str) -> Shop:
    """Lazily read the five stored shop tables from a snapshot folder."""
    return Shop(*(read_table(spark, root, spec.file) for spec in STORED_SPECS))

"""Repair of the stored tables: take out every row that breaks a declared rule.

Tables are cleaned parents first, so that the removal of a row spreads to all
rows below it.  Only the ids of removed rows are joined back to a table: rows
that stay are not shuffled by a key that they share with many others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.patterns import spread_by
from ledgerlens.operators.rules import missing_parent_keys, records, row_checks
from ledgerlens.sources.schemas import STATUSES, STORED_SPECS, TableSpec
from ledgerlens.sources.tables import Shop


def broken_rows(df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """Ids of rows that break a rule of their own or refer to a parent that is not in ``parents``."""
    parts = [df.where(F.size(records(row_checks(spec))) > 0).select("id")]
    for fk in spec.foreign_keys:
        missing = missing_parent_keys(df, fk.column, parents[fk.parent])
        parts.append(df.select("id", fk.column).join(missing, fk.column, "left_semi").select("id"))
    return reduce(DataFrame.union, parts).distinct()


def later_repeats(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Ids of rows that share ``key`` with a row of a lower id."""
    firsts = spread_by(df.select("id", *key), *key).groupBy(*key).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return df.select("id", *key).join(firsts, list(key)).where("id > first").select("id")


def repair(shop: Shop, folder: str) -> DataFrame:
    """Write the clean tables to ``folder/clean`` and the removed rows to ``folder/removed``; list the latter.

    A row goes if it breaks a rule of its own, or if its parent is unknown or
    goes.  Of the rows then left that share a unique value, the one with the
    lowest id stays.  What stays breaks no rule, so a second repair removes
    nothing.  Ids are distinct within a table.
    """
    spark = shop.users.sparkSession
    clean: dict[str, DataFrame] = {}
    removed = []
    for spec in STORED_SPECS:
        stored, ids = shop.by_name()[spec.name], spark.read.schema("id long")
        broken_rows(stored, spec, clean).write.parquet(f"{folder}/ids/broken/{spec.name}")
        gone = ids.parquet(f"{folder}/ids/broken/{spec.name}")
        for number, key in enumerate(spec.unique):
            path = f"{folder}/ids/repeats-{number}/{spec.name}"
            later_repeats(stored.join(gone, "id", "left_anti"), key).write.parquet(path)
            gone = gone.union(ids.parquet(path))
        stored.join(gone, "id", "left_anti").select(stored.columns).write.parquet(f"{folder}/clean/{spec.name}")
        stored.join(gone, "id", "left_semi").select(stored.columns).write.parquet(f"{folder}/removed/{spec.name}")
        clean[spec.name] = spark.read.schema(spec.schema).parquet(f"{folder}/clean/{spec.name}")
        removed.append(gone.select(F.lit(spec.name).alias("table_name"), F.col("id").alias("row_id")))
    return reduce(DataFrame.union, removed)


def _repair_sql() -> str:
    """For each table: rows that are right by themselves (``ok_``), then one for each unique value (``clean_``)."""
    steps, listed = [], []
    for spec in STORED_SPECS:
        rules = [f"{c} IS NOT NULL" for c in spec.not_null]
        rules += [f"coalesce(length({c}) <= {n}, true)" for c, n in spec.max_length.items()]
        rules += [f"coalesce({c} >= 0, true)" for c in spec.non_negative]
        rules += [f"coalesce({c} > 0, true)" for c in spec.positive]
        rules += [f"{c} IN {STATUSES}" for c in spec.allowed]
        rules += [f"{c} IS NOT DISTINCT FROM TRY_CAST({q} * {p} AS DECIMAL(12,2)) AND {c} IS NOT NULL"
                  for c, (q, p) in spec.generated.items()]
        rules += [f"{fk.column} IN (SELECT id FROM clean_{fk.parent})" for fk in spec.foreign_keys]
        steps.append(f"ok_{spec.name} AS (SELECT * FROM {spec.file} WHERE {' AND '.join(rules)})")
        firsts = " AND ".join(f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY id) = 1" for key in spec.unique)
        steps.append(f"clean_{spec.name} AS (SELECT * FROM ok_{spec.name}{' QUALIFY ' + firsts if firsts else ''})")
        listed.append(f"SELECT '{spec.name}' AS table_name, id AS row_id FROM {spec.file} "
                      f"WHERE id NOT IN (SELECT id FROM clean_{spec.name})")
    return "WITH " + ",\n".join(steps) + "\n" + "\nUNION ALL\n".join(listed) + "\nORDER BY table_name, row_id"


REPAIR_SHOP_TABLES_SQL = _repair_sql()

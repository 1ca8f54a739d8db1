"""Data-quality audits of the stored snapshot: declared rules, declared schemas and column profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.rules import broken_rules
from ledgerlens.sources.schemas import DECLARED, STORED_SPECS, TableSpec
from ledgerlens.sources.tables import Shop, table_path


def stored_table_violations(shop: Shop) -> DataFrame:
    """Every (table, rule, column, row id) broken by the stored tables."""
    tables = shop.by_name()
    parents = {name: df.select("id") for name, df in tables.items()}
    parts = [broken_rules(tables[s.name], s, parents) for s in STORED_SPECS]
    return reduce(DataFrame.unionByName, parts).orderBy("table_name", "rule", "column_name", "row_id")


def _violations_sql(spec: TableSpec, files: dict[str, str]) -> list[str]:
    t, n = spec.file, spec.name
    head = f"SELECT '{n}' AS table_name, '{{rule}}' AS rule, '{{col}}' AS column_name, t.id AS row_id FROM {t} t"
    out = []
    for c in spec.not_null:
        out.append(head.format(rule="not_null", col=c) + f" WHERE t.{c} IS NULL")
    for c, size in spec.max_length.items():
        out.append(head.format(rule="too_long", col=c) + f" WHERE length(t.{c}) > {size}")
    for c in spec.non_negative:
        out.append(head.format(rule="out_of_range", col=c) + f" WHERE t.{c} < 0")
    for c in spec.positive:
        out.append(head.format(rule="out_of_range", col=c) + f" WHERE t.{c} <= 0")
    for c, values in spec.allowed.items():
        listed = ", ".join(f"'{v}'" for v in values)
        out.append(head.format(rule="bad_status", col=c) + f" WHERE t.{c} IS NOT NULL AND t.{c} NOT IN ({listed})")
    for c, (q, p) in spec.generated.items():
        out.append(head.format(rule="generated", col=c)
                   + f" WHERE t.{c} IS NULL OR t.{c} IS DISTINCT FROM TRY_CAST(t.{q} * t.{p} AS DECIMAL(12,2))")
    for key in ((spec.primary_key,),) + spec.unique:
        cols = ", ".join(key)
        nn = " AND ".join(f"{k} IS NOT NULL" for k in key)
        out.append(head.format(rule="duplicate", col=",".join(key))
                   + f" JOIN (SELECT {cols} FROM {t} WHERE {nn} GROUP BY {cols} HAVING count(*) > 1) d USING ({cols})")
    for fk in spec.foreign_keys:
        parent = files[fk.parent]
        out.append(head.format(rule="no_parent", col=fk.column)
                   + f" WHERE t.{fk.column} IS NOT NULL AND NOT EXISTS "
                     f"(SELECT 1 FROM {parent} p WHERE p.id = t.{fk.column})")
    return out


STORED_TABLE_VIOLATIONS_SQL = (
    "SELECT DISTINCT * FROM (\n"
    + "\nUNION ALL\n".join(q for s in STORED_SPECS
                           for q in _violations_sql(s, {x.name: x.file for x in STORED_SPECS}))
    + "\n) v ORDER BY table_name, rule, column_name, row_id")


def check_table_schemas(spark: SparkSession, root: str, files: list[str] | None = None) -> DataFrame:
    """Compare each input file's schema with its declaration, column by column.

    Only file footers are read (no data), on the Spark driver.  One row per
    column declared or found; a missing side has a NULL type.
    """
    rows = []
    for file in files or list(DECLARED):
        declared = {f.name: f.dataType.simpleString() for f in DECLARED[file].fields}
        found = {f.name: f.dataType.simpleString()
                 for f in spark.read.parquet(table_path(root, file)).schema.fields}
        for col in list(declared) + [c for c in found if c not in declared]:
            d, f = declared.get(col), found.get(col)
            rows.append((file, col, d, f, d is not None and d == f))
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
                           T.StructField("declared_type", T.StringType()), T.StructField("found_type", T.StringType()),
                           T.StructField("ok", T.BooleanType())])
    return spark.createDataFrame(rows, schema).orderBy("table_name", "column_name")


def profile_column(df: DataFrame, table: str, field: T.StructField) -> DataFrame:
    """One row of figures about a column, found from the number of rows with each of its values."""
    is_text = isinstance(field.dataType, T.StringType)
    has_range = isinstance(field.dataType, (T.NumericType, T.TimestampNTZType))
    value = F.col("value")
    values = df.groupBy(F.col(field.name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    length = F.max(F.char_length(value)) if is_text else F.lit(None).cast("int")
    lowest, highest = ((f(value) if has_range else F.lit(None)).cast("string") for f in (F.min, F.max))
    return values.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count(value).alias("distinct_count"), length.alias("max_length"), lowest.alias("lowest"), highest.alias("highest"),
    ).select(F.lit(table).alias("table_name"), F.lit(field.name).alias("column_name"), "*")


def profile_stored_tables(shop: Shop) -> DataFrame:
    """Row, NULL and distinct counts, text lengths and value ranges of every column of the five tables."""
    parts = [profile_column(df, name, field) for name, df in shop.by_name().items() for field in df.schema.fields]
    return reduce(DataFrame.unionByName, parts).orderBy("table_name", "column_name")


def _profile_sql() -> str:
    parts = []
    for spec in STORED_SPECS:
        for field in spec.schema.fields:
            c, ranged = field.name, isinstance(field.dataType, (T.NumericType, T.TimestampNTZType))
            length = f"max(length({c}))" if isinstance(field.dataType, T.StringType) else "NULL"
            low, high = (f"CAST({f}({c}) AS VARCHAR)" if ranged else "NULL" for f in ("min", "max"))
            parts.append(f"SELECT '{spec.name}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
                         f"count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count, "
                         f"{length} AS max_length, {low} AS lowest, {high} AS highest FROM {spec.file}")
    return "\nUNION ALL\n".join(parts) + "\nORDER BY table_name, column_name"


PROFILE_STORED_TABLES_SQL = _profile_sql()

"""Schema-free building blocks shared by the reports.

Each helper is a few DataFrame calls chosen for a good plan at scale:

* presence tests are semi/anti joins against the *distinct* keys of the other
  side, so a hot key (one product on a tenth of all lines) is collapsed by the
  map-side partial aggregate before the shuffle;
* facts are aggregated to the entity grain before names are attached, so the
  shuffle carries one row per entity, never per line;
* top-N is ``orderBy(...).limit(n)`` which plans as ``TakeOrderedAndProject``
  (a per-partition top-N, no global sort), and only the n winners are
  broadcast back for their names: their size is bounded by ``n``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keys_of(df: DataFrame, column: str, alias: str | None = None, distinct: bool = True) -> DataFrame:
    """The non-NULL values of one column, renamed, deduplicated when asked."""
    out = df.select(F.col(column).alias(alias or column)).where(F.col(alias or column).isNotNull())
    return out.distinct() if distinct else out


def present_in(df: DataFrame, key: str, parent: DataFrame, parent_key: str = "id",
               parent_unique: bool = True) -> DataFrame:
    """Rows of ``df`` whose ``key`` is a value of ``parent.parent_key``."""
    return df.join(keys_of(parent, parent_key, key, distinct=not parent_unique), key, "left_semi")


def absent_from(df: DataFrame, key: str, other: DataFrame, other_key: str,
                other_unique: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``key`` never occurs in ``other.other_key`` (NOT EXISTS)."""
    return df.join(keys_of(other, other_key, key, distinct=not other_unique), key, "left_anti")


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in ``order``; ``order`` must end with a unique key."""
    return df.orderBy(*order).limit(n)


def with_attributes(df: DataFrame, key: str, dim: DataFrame, columns: dict[str, str],
                    dim_key: str = "id", bounded: bool = False, how: str = "inner") -> DataFrame:
    """Attach ``dim`` columns (dim name -> output name) to ``df`` by key.

    ``bounded`` says ``df`` has a small proven size (a top-N result), so it is
    broadcast and ``dim`` is streamed without a shuffle.  Otherwise Spark picks
    the join from its size estimates and adaptive statistics.
    """
    side = dim.select(F.col(dim_key).alias(key), *[F.col(c).alias(a) for c, a in columns.items()])
    left = F.broadcast(df) if bounded else df
    if bounded and how == "inner":
        return side.join(left, key, "inner")
    return left.join(side, key, how)


def mean_stats(df: DataFrame, value: str, **extra: Column) -> Column:
    """One-row scalar subquery: struct of ``s`` = sum and ``n`` = count of ``value``, plus ``extra``.

    All fields come from one aggregate, so every use of the struct shares a
    single subquery run over ``df``.
    """
    fields = [F.sum(value).alias("s"), F.count(value).alias("n")] + [c.alias(k) for k, c in extra.items()]
    return df.agg(F.struct(*fields).alias("stats")).scalar()


def exact_above_mean(df: DataFrame, value: str, stats: Column | None = None) -> Column:
    """Predicate: ``value`` strictly above the exact mean of ``value`` over ``df``.

    Written as ``value * n > sum`` so no rounded quotient is compared.  The
    totals come from an uncorrelated scalar subquery (``mean_stats``) that
    Spark runs once.
    """
    stats = mean_stats(df, value) if stats is None else stats
    return F.col(value) * stats["n"] > stats["s"]


def grain_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: the row count and the number of distinct key tuples (NULL included).

    One pass: group on the key (NULL forms its own group), then sum the group
    sizes and count the groups.
    """
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
                      F.count(F.lit(1)).alias("key_count"))


def spread_by(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows out by key to as many partitions as the session sets, for joins and groups on ``keys``.

    Adaptive execution merges the partitions of a shuffle up to a size that is
    small on disk, but many times as large once its rows are unpacked and
    sorted.  Partitions with a set number stay apart, so a task needs memory
    for its own share only.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def skew_safe_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                   salt_by: Sequence[str] | None = None, counts_from: DataFrame | None = None) -> DataFrame:
    """Join a large ``fact`` to ``dim`` on a ``key`` that may be hot, splitting hot keys.

    A key is hot when it holds more than 1/P of the fact rows (P = shuffle
    partitions), i.e. more than one reducer's fair share; there are at most
    P such keys, so the hot-key list has a proven bound and is broadcast.
    A hot key gets as many buckets as it holds fair shares.  Its fact rows are
    dealt to them by a hash of ``salt_by`` (deterministic, so a retried task
    sends every row where it went before), and its dimension rows are
    repeated once per bucket; all other rows use bucket 0.  The result equals
    ``fact.join(dim, key, how)`` for ``inner`` and ``left``.

    ``counts_from`` finds the hot keys in a cheaper plan with the same
    ``key`` values as ``fact`` (e.g. the input of a chain of row-preserving
    left joins), so a chain of these joins does not recompute its earlier
    links to count keys.
    """
    parts = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source = fact if counts_from is None else counts_from
    counts = source.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_sk_n"))
    shares = F.col("_sk_n") * parts / counts.agg(F.sum("_sk_n")).scalar()
    hot = F.broadcast(counts.select(key, F.ceil(shares).cast("int").alias("_sk_buckets")).where("_sk_buckets > 1"))
    buckets = F.coalesce("_sk_buckets", F.lit(1))
    salt = F.pmod(F.xxhash64(*(salt_by or fact.columns)), buckets).cast("int")
    salted = fact.join(hot, key, "left").withColumn("_sk_salt", salt).drop("_sk_buckets")
    repeated = (dim.join(hot, key, "left")
                .withColumn("_sk_salt", F.explode(F.sequence(F.lit(0), buckets - 1))).drop("_sk_buckets"))
    return salted.join(repeated, [key, "_sk_salt"], how).drop("_sk_salt")

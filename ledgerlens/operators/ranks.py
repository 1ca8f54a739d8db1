"""Exact ranks and order statistics for groups of any size.

``rank() OVER (PARTITION BY g ORDER BY v)`` sorts each group in one task.
Here equal values are counted first, so that a value that half of all rows
share is one row.  The distinct values are then range partitioned; each
partition adds up its own counts, and what lies in earlier partitions comes
from a table with one row for each partition and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir


def counts_below(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """One row for each distinct ``value`` of a group.

    Adds ``here`` (rows with this value), ``below`` (rows of the group with a
    lower one) and ``total`` (all rows of the group).  NULL values are left
    out.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("here"))
    # The checkpoint fixes which rows a partition holds.
    spread = counts.repartitionByRange(*group, value).checkpoint().withColumn("_part", F.spark_partition_id())
    of_part = spread.groupBy(*group, "_part").agg(F.sum("here").alias("_held"))
    parts = Window.partitionBy(*group).orderBy("_part")
    starts = of_part.select(*group, "_part", (F.sum("_held").over(parts) - F.col("_held")).alias("_start"),
                            F.sum("_held").over(Window.partitionBy(*group)).alias("total"))
    inside = Window.partitionBy(*group, "_part").orderBy(value)
    below = F.sum("here").over(inside) - F.col("here") + F.col("_start")
    return spread.join(starts, [*group, "_part"]).select(*group, value, "here", below.alias("below"), "total")


def order_statistics(df: DataFrame, group: Sequence[str], value: str, percents: dict[str, int]) -> DataFrame:
    """For each group its number of rows as ``total``, and for each percentage the smallest value that so many do not exceed.

    The results are values that occur, never interpolated ones.  ``percents``
    maps output names to percentages.
    """
    up_to = F.col("below") + F.col("here")
    return counts_below(df, group, value).groupBy(*group).agg(
        F.max("total").alias("total"),
        *(F.min(F.when(100 * up_to >= percent * F.col("total"), F.col(value))).alias(name) for name, percent in percents.items()))

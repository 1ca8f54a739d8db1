"""The first event after a moment, for many moments, without a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_after(moments: DataFrame, moment: str, events: DataFrame, event: str, by: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: the earliest ``event`` strictly after ``moment`` among the events with equal ``by``; NULL if none.

    Both times are cut into hours.  A moment meets the events of its own hour
    in one sorted pass.  If none of them is later, the answer is the first
    event of the next hour that has one, found in a table of hours.
    """
    keys = [*by, "_hour"]
    hour = F.date_trunc("hour", "_at").cast("timestamp_ntz").alias("_hour")
    told = events.select(*by, F.col(event).alias("_at")).distinct().select("*", hour, F.col("_at").alias("_event"))
    asked = moments.withColumn("_at", F.col(moment)).select("*", hour)

    hours = told.select(*keys, "_at").unionByName(asked.select(*keys, F.lit(None).cast("timestamp_ntz").alias("_at")))
    later_hours = Window.partitionBy(*by).orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    next_hour = hours.groupBy(*keys).agg(F.min("_at").alias("_first")).select(*keys, F.min("_first").over(later_hours).alias("_next"))

    # Going back in time, a moment comes before the events of the same time, so it does not see them.
    backwards = Window.partitionBy(*keys).orderBy(F.desc("_at"), F.col("_event").isNotNull()).rowsBetween(
        Window.unboundedPreceding, 0)
    both = asked.unionByName(told, allowMissingColumns=True).withColumn("_same", F.min("_event").over(backwards))
    return (both.where("_event is null").join(next_hour, keys, "left")
            .select(*moments.columns, F.coalesce("_same", "_next").alias(out)))

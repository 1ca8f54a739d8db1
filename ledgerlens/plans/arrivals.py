"""Arrival times of intake batches, against the promise that a batch arrives within 20 minutes."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import micros_between
from ledgerlens.operators.asof import first_after

WINDOW = dt.timedelta(minutes=20)


def intake_batch_latency(intake: dict[str, DataFrame], window: dt.timedelta = WINDOW) -> DataFrame:
    """For every batch the seconds from its first row to its last, and to the moment it can be decided.

    A stream knows that a batch is complete once it sees a row of the same
    table that arrived more than ``window`` after the batch's first one.  A
    batch that the end of the stream leaves open has no such moment.
    """
    arrivals = reduce(DataFrame.unionByName, (rows.select(F.lit(table).alias("table_name"), "batch_id", "received_at")
                                              for table, rows in intake.items()))
    batches = arrivals.groupBy("table_name", "batch_id").agg(F.min("received_at").alias("first_received_at"),
                                                             F.max("received_at").alias("last"))
    batches = batches.withColumn("due", F.col("first_received_at") + F.lit(window))
    decided = first_after(batches, "due", arrivals, "received_at", ["table_name"], "decided_at")
    arrival, decision = (micros_between("first_received_at", c) for c in ("last", "decided_at"))
    return decided.select("table_name", "batch_id", "first_received_at", (arrival / 1_000_000).alias("arrival_seconds"),
                          (decision / 1_000_000).alias("decision_seconds"),
                          (F.col("last") <= F.col("due")).alias("on_time")).orderBy("table_name", "batch_id")


INTAKE_BATCH_LATENCY_SQL = """
WITH a AS (SELECT 'users' AS table_name, batch_id, received_at FROM user_intake
           UNION ALL SELECT 'products', batch_id, received_at FROM product_intake
           UNION ALL SELECT 'orders', batch_id, received_at FROM order_intake
           UNION ALL SELECT 'order_items', batch_id, received_at FROM line_intake),
b AS (SELECT table_name, batch_id, min(received_at) AS first, max(received_at) AS last FROM a GROUP BY ALL)
SELECT table_name, batch_id, first AS first_received_at, (epoch_us(last) - epoch_us(first)) / 1000000 AS arrival_seconds,
       ((SELECT epoch_us(min(a.received_at)) FROM a WHERE a.table_name = b.table_name AND a.received_at > b.first + INTERVAL 20 MINUTE)
        - epoch_us(first)) / 1000000 AS decision_seconds, last <= first + INTERVAL 20 MINUTE AS on_time
FROM b ORDER BY table_name, batch_id
"""

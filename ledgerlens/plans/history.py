"""Reports over the status history of orders: backlog and lead times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import as_date, day_of, micros_between, month_start
from ledgerlens.functions.money import MONEY_SUM
from ledgerlens.operators.ranks import order_statistics

OPEN_STATUSES = ("pending", "paid", "shipped")
#: The last full day before the snapshot was taken.
LAST_DAY = "2026-01-20"


def _timed(changes: DataFrame, orders: DataFrame, *columns: str) -> DataFrame:
    """Changes with a time, with columns of their order; those of unknown orders are left out."""
    return changes.where("changed_at is not null").join(orders.select(F.col("id").alias("order_id"), *columns), "order_id")


def order_backlog_by_day(changes: DataFrame, orders: DataFrame, last_day: str | dt.date = LAST_DAY) -> DataFrame:
    """Number and amount of open orders at the end of each day, by the status they had then.

    An order enters a status on the day that it ends in it and leaves it on
    the day of its next change, so each change counts twice at most, however
    long the order stays open.  Only the sums of each day are then added up
    over the calendar.
    """
    last = F.lit(as_date(last_day))
    day_ends = (_timed(changes, orders, "total").select("*", day_of("changed_at").alias("day")).where(F.col("day") <= last)
                .groupBy("order_id", "day").agg(F.max_by("status", F.struct("changed_at", "change_id")).alias("status"),
                                                F.first("total").alias("total")))
    before = F.lag("status").over(Window.partitionBy("order_id").orderBy("day"))
    moves = day_ends.select("day", "status", "total", before.alias("before")).select("day", F.inline(F.array(
        F.struct(F.col("status"), F.lit(1).alias("orders"), F.col("total").alias("amount")),
        F.struct(F.col("before").alias("status"), F.lit(-1).alias("orders"), (-F.col("total")).alias("amount")))))
    daily = moves.where("status is not null").groupBy("day", "status").agg(
        F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))
    days = daily.agg(F.min("day").alias("first")).select(F.explode(F.sequence("first", last)).alias("day"))
    calendar = days.select("day", F.explode(F.array(*map(F.lit, OPEN_STATUSES))).alias("status"))
    so_far = Window.partitionBy("status").orderBy("day")  # one row for each day
    return calendar.join(daily, ["day", "status"], "left").select(
        "day", "status", F.coalesce(F.sum("orders").over(so_far), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("amount").over(so_far), F.lit(0)).cast(MONEY_SUM).alias("amount")).orderBy("day", "status")


ORDER_BACKLOG_BY_DAY_SQL = """
WITH c AS (SELECT s.*, o.total, CAST(s.changed_at AS DATE) AS day
           FROM order_status_changes s JOIN shop_orders o ON o.id = s.order_id WHERE s.changed_at IS NOT NULL),
e AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY order_id, day ORDER BY changed_at DESC, change_id DESC) = 1),
i AS (SELECT *, lead(day, 1, DATE '2026-01-21') OVER (PARTITION BY order_id ORDER BY day) AS until FROM e),
d AS (SELECT CAST(unnest(generate_series((SELECT min(day) FROM c), DATE '2026-01-20', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT d.day, s.status, count(i.order_id) AS orders, CAST(coalesce(sum(i.total), 0) AS DECIMAL(22,2)) AS amount
FROM d CROSS JOIN (VALUES ('pending'), ('paid'), ('shipped')) s(status)
LEFT JOIN i ON i.status = s.status AND i.day <= d.day AND d.day < i.until
GROUP BY d.day, s.status ORDER BY d.day, s.status
"""


def order_lead_times_by_month(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Typical and slow times from an order to its payment, shipping, delivery or cancellation, by month of the latter.

    The first change to a status counts.  Median and 90th percentile are
    lead times that occur.
    """
    later = _timed(changes, orders.where("created_at is not null"), "created_at").where("status <> 'pending'")
    reached = later.groupBy("order_id", "status").agg(F.min("changed_at").alias("at"), F.first("created_at").alias("created_at"))
    leads = reached.select(month_start("at").alias("month"), "status", micros_between("created_at", "at").alias("lead"))
    found = order_statistics(leads, ["month", "status"], "lead", {"median": 50, "p90": 90})
    hours = ((F.col(name) / 3_600_000_000).alias(f"{name}_hours") for name in ("median", "p90"))
    return found.select("month", "status", F.col("total").alias("orders"), *hours).orderBy("month", "status")


ORDER_LEAD_TIMES_BY_MONTH_SQL = """
WITH r AS (SELECT s.order_id, s.status, min(s.changed_at) AS reached_at, any_value(o.created_at) AS created_at
           FROM order_status_changes s JOIN shop_orders o ON o.id = s.order_id
           WHERE s.changed_at IS NOT NULL AND o.created_at IS NOT NULL AND s.status <> 'pending'
           GROUP BY s.order_id, s.status),
l AS (SELECT CAST(date_trunc('month', reached_at) AS DATE) AS month, status, epoch_us(reached_at) - epoch_us(created_at) AS lead FROM r)
SELECT month, status, count(*) AS orders, quantile_disc(lead, 0.5) / 3600000000 AS median_hours,
       quantile_disc(lead, 0.9) / 3600000000 AS p90_hours
FROM l GROUP BY month, status ORDER BY month, status
"""


def order_status_funnel(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """How many orders of each month got as far as each step, and how many were cancelled.

    A later step implies the earlier ones, so a change that was never written
    does no harm.
    """
    steps = ("paid", "shipped", "delivered")
    known = orders.where("created_at is not null").select(F.col("id").alias("order_id"), month_start("created_at").alias("month"))
    reached = changes.groupBy("order_id").agg(
        *(F.max(F.col("status").isin(*steps[i:])).alias(step) for i, step in enumerate(steps)),
        F.max(F.col("status") == "cancelled").alias("cancelled"))
    return reached.join(known, "order_id").groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"), *(F.count_if(name).alias(name) for name in (*steps, "cancelled"))).orderBy("month")


ORDER_STATUS_FUNNEL_SQL = """
WITH r AS (SELECT order_id, max(CASE status WHEN 'paid' THEN 1 WHEN 'shipped' THEN 2 WHEN 'delivered' THEN 3 ELSE 0 END) AS step,
                  max(CASE WHEN status = 'cancelled' THEN 1 ELSE 0 END) AS cancelled
           FROM order_status_changes GROUP BY order_id)
SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS month, count(*) AS orders, count(*) FILTER (WHERE step >= 1) AS paid,
       count(*) FILTER (WHERE step >= 2) AS shipped, count(*) FILTER (WHERE step >= 3) AS delivered,
       count(*) FILTER (WHERE cancelled = 1) AS cancelled
FROM r JOIN shop_orders o ON o.id = r.order_id WHERE o.created_at IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


def reconcile_order_status(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders whose status is not that of their last recorded change, or that have none."""
    last = changes.where("changed_at is not null").groupBy("order_id").agg(
        F.max_by(F.struct("status", "changed_at"), F.struct("changed_at", "change_id")).alias("last"))
    both = orders.select(F.col("id").alias("order_id"), "status").join(last, "order_id", "left")
    return both.where(~F.col("status").eqNullSafe(F.col("last.status"))).select(
        "order_id", "status", F.col("last.status").alias("last_status"), F.col("last.changed_at").alias("last_changed_at")).orderBy("order_id")


RECONCILE_ORDER_STATUS_SQL = """
WITH l AS (SELECT * FROM order_status_changes WHERE changed_at IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT o.id AS order_id, o.status, l.status AS last_status, l.changed_at AS last_changed_at
FROM shop_orders o LEFT JOIN l ON l.order_id = o.id
WHERE o.status IS DISTINCT FROM l.status ORDER BY o.id
"""

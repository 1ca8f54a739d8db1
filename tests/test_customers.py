"""Ranks, as-of search, merged accounts and product pairs on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

import seed
from ledgerlens.functions.dates import micros_between
from ledgerlens.operators.asof import first_after
from ledgerlens.operators.ranks import counts_below, order_statistics
from ledgerlens.plans.baskets import frequent_product_pairs, recommend_products
from ledgerlens.plans.controls import user_email_clashes
from ledgerlens.plans.customers import erase_personal_data, merge_duplicate_users
from ledgerlens.session import fresh_workspace
from ledgerlens.sources.schemas import ORDERS, USERS
from ledgerlens.sources.tables import load_shop, read_table

T0 = dt.datetime(2026, 1, 21, 9, 30)


def test_ranks_and_order_statistics(spark):
    pick = random.Random(10)
    rows = [(pick.choice("ab"), pick.choice([5, 5, 5, pick.randrange(1_000), None])) for _ in range(3_000)] + [("c", 7)]
    df = spark.createDataFrame(rows, "g string, v long")
    held = {g: sorted(v for h, v in rows if h == g and v is not None) for g in "abc"}
    for row in counts_below(df, ["g"], "v").collect():
        values = held[row.g]
        assert (row.here, row.below, row.total) == (values.count(row.v), values.index(row.v), len(values))
    stats = {row.g: row for row in order_statistics(df, ["g"], "v", {"lowest": 0, "median": 50, "p90": 90, "highest": 100}).collect()}
    for g, values in held.items():
        found = stats[g]
        assert (found.lowest, found.highest, found.total) == (values[0], values[-1], len(values))
        assert (found.median, found.p90) == tuple(values[-(-len(values) * p // 100) - 1] for p in (50, 90))
    assert counts_below(df.limit(0), [], "v").collect() == []


def test_first_event_after_each_moment(spark):
    pick = random.Random(11)

    def times(count):
        return [(pick.choice("ab"), T0 + dt.timedelta(minutes=pick.choice([pick.randrange(200), pick.randrange(20_000)])))
                for _ in range(count)]

    events, moments = times(300), times(400) + [("c", T0)]
    moments += [events[0], events[0]]
    found = first_after(spark.createDataFrame(moments, "by string, at timestamp_ntz"), "at",
                        spark.createDataFrame(events, "by string, seen timestamp_ntz"), "seen", ["by"], "next").collect()
    expected = [(by, at, min((e for b, e in events if b == by and e > at), default=None)) for by, at in moments]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_microseconds_between_ignore_time_zones(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    later = dt.datetime(2026, 3, 29, 3, 30, 0, 250_000)  # after the clocks change in Berlin
    rows = spark.createDataFrame([(T0, later), (later, T0)], "a timestamp_ntz, b timestamp_ntz")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        found = [row[0] for row in rows.select(micros_between("a", "b")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    expected = (later - T0) // dt.timedelta(microseconds=1)
    assert found == [expected, -expected]


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_merged_accounts_keep_all_orders(spark, request, where):
    shop, folder = load_shop(spark, request.getfixturevalue(where)), fresh_workspace(spark, "test-merge")
    merged = merge_duplicate_users(shop, folder)
    users, orders = spark.read.schema(USERS.schema).parquet(f"{folder}/users"), spark.read.schema(ORDERS.schema).parquet(f"{folder}/orders")
    assert user_email_clashes(users).isEmpty() and users.exceptAll(shop.users).isEmpty()
    assert users.count() + merged.count() == shop.users.count()
    kept = {row.user_id: row.kept_user_id for row in merged.collect()}
    expected = sorted(((*row[:1], kept.get(row.user_id, row.user_id), *row[2:]) for row in shop.orders.collect()), key=repr)
    assert sorted(map(tuple, orders.collect()), key=repr) == expected


def test_pairs_of_products(spark):
    lines = [(order, product, 1, "1.00") for order, products in enumerate(
        [(1, 2, 3), (1, 2), (2, 1, 1), (1, 3), (1, 2, 99), (2, 3)], start=1) for product in products]
    orders = [(i, 1, "1.00", "cancelled" if i == 5 else "paid") for i in range(1, 7)]
    shop = seed.seed_shop(spark)
    shop = shop._replace(order_items=seed.lines(spark, lines),
                         orders=spark.createDataFrame([(i, u, D(t), s, T0, T0) for i, u, t, s in orders], ORDERS.schema))
    assert [tuple(row) for row in frequent_product_pairs(shop).collect()] == [(1, 2, 3, 3 * 5 / (4 * 4))]
    assert frequent_product_pairs(shop, 2).count() == 3
    # User 1 has products 1 to 3; user 2 joins with a single product and is offered its companions, ties by id.
    shop = shop._replace(orders=shop.orders.withColumn("user_id", F.when(F.col("id") == 3, 2).otherwise(1).cast("long")),
                         order_items=shop.order_items.where("order_id <> 3 or product_id = 1"))
    assert [tuple(row) for row in recommend_products(shop, min_orders=2).collect()] == [(2, 1, 2, 2), (2, 2, 3, 2)]
    assert frequent_product_pairs(shop._replace(order_items=shop.order_items.where(F.lit(False)))).collect() == []


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_a_second_erasure_changes_nothing(spark, request, where):
    root, folders = request.getfixturevalue(where), [fresh_workspace(spark, "test-erase") for _ in range(2)]
    users, requests = load_shop(spark, root).users, read_table(spark, root, "delete_requests")
    erased = {row.user_id for row in erase_personal_data(users, requests, folders[0]).where("erased").collect()}
    first = spark.read.schema(USERS.schema).parquet(f"{folders[0]}/users")
    before, after = ({row.id: row for row in table.collect()} for table in (users, first))
    assert before.keys() == after.keys() and erased
    assert {i for i in before if before[i] != after[i]} == erased
    assert all(before[i].password_hash != after[i].password_hash and before[i].created_at == after[i].created_at for i in erased)
    erase_personal_data(first, requests, folders[1])
    second = spark.read.schema(USERS.schema).parquet(f"{folders[1]}/users")
    assert {row.id: row for row in second.collect()} == after


def test_erased_emails_are_free(spark):
    # Made-up accounts: 1 asks; 2 is the same person; 3 and 4 hold addresses that 1 and 2 would get.
    emails = {1: "Ann@example.test", 2: " ann@EXAMPLE.test", 3: "Erased-1-0@erased.invalid", 4: "erased-2-7@erased.invalid",
              5: "erased-5-0@erased.invalid", 6: "bo@example.test"}
    users = spark.createDataFrame([(i, email, "N", "h", True, T0, T0) for i, email in emails.items()], USERS.schema)
    requests = spark.createDataFrame([(1, "user", 1), (2, "user", 1), (3, "user", 99), (4, "order", 6)],
                                     "request_id long, target string, target_id long")
    found = {row.user_id: row.email for row in erase_personal_data(users, requests, fresh_workspace(spark, "test-erase")).collect()}
    assert found == {**emails, 1: "erased-1-1@erased.invalid", 2: "erased-2-8@erased.invalid"}

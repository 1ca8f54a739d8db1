"""Customer scores, the merge of accounts that belong to one person, and the erasure of personal data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import MONEY_SUM
from ledgerlens.operators.patterns import present_in, skew_safe_join
from ledgerlens.operators.ranks import counts_below
from ledgerlens.plans.controls import normalized_email
from ledgerlens.session import ensure_checkpoint_dir
from ledgerlens.sources.schemas import CANCELLED
from ledgerlens.sources.tables import Shop

SCORES = 5


def _score(df: DataFrame, value: str) -> Column:
    """1 + floor(5 * w / n), where w of the n rows have a lower value.

    The score only grows with the value, so it is known from the lowest value
    that reaches each score: four numbers, found without ranking all rows.
    """
    higher = [str(score) for score in range(2, SCORES + 1)]
    starts = counts_below(df, [], value).agg(F.struct(
        *(F.min(F.when(SCORES * F.col("below") >= (int(score) - 1) * F.col("total"), F.col(value))).alias(score)
          for score in higher)).alias("starts")).scalar()
    return reduce(Column.__add__, (F.coalesce(F.col(value) >= starts[score], F.lit(False)).cast("int") for score in higher), F.lit(1))


def customer_rfm_scores(shop: Shop) -> DataFrame:
    """Recency, frequency and spend of every buyer, each with a score from 1 to 5; equal values score the same."""
    ensure_checkpoint_dir(shop.orders.sparkSession)
    orders = shop.orders.where((F.col("status") != CANCELLED) & F.col("created_at").isNotNull())
    by_user = orders.groupBy("user_id").agg(F.max("created_at").alias("last_order_at"), F.count(F.lit(1)).alias("order_count"),
                                            F.sum("total").cast(MONEY_SUM).alias("spend"))
    buyers = present_in(by_user, "user_id", shop.users).checkpoint()
    return buyers.select("user_id", "last_order_at", "order_count", "spend", _score(buyers, "last_order_at").alias("recency"),
                         _score(buyers, "order_count").alias("frequency"), _score(buyers, "spend").alias("monetary")).orderBy("user_id")


CUSTOMER_RFM_SCORES_SQL = """
WITH b AS (SELECT user_id, max(created_at) AS last_order_at, count(*) AS order_count, CAST(sum(total) AS DECIMAL(22,2)) AS spend
           FROM shop_orders WHERE status <> 'cancelled' AND created_at IS NOT NULL AND user_id IN (SELECT id FROM shop_users)
           GROUP BY user_id)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_order_at) - 1) // count(*) OVER () AS recency,
       1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS frequency,
       1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS monetary
FROM b ORDER BY user_id
"""


def duplicate_users(users: DataFrame) -> DataFrame:
    """Users whose email another user of a lower id has too, apart from case and outer spaces: user_id, kept_user_id."""
    emails = users.where("email is not null").select(F.col("id").alias("user_id"), normalized_email())
    firsts = emails.groupBy("normalized").agg(F.min("user_id").alias("kept_user_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return emails.join(firsts, "normalized").where("user_id <> kept_user_id").select("user_id", "kept_user_id")


def merge_duplicate_users(shop: Shop, folder: str) -> DataFrame:
    """Write users without duplicates to ``folder/users`` and orders with the ids of those who stay to ``folder/orders``.

    Returns each removed user with the one that stays and the number of orders
    moved.  Orders of one very active user are rewritten by several tasks.
    """
    spark = shop.users.sparkSession
    duplicate_users(shop.users).write.parquet(f"{folder}/merged")
    merged = spark.read.schema("user_id long, kept_user_id long").parquet(f"{folder}/merged")
    gone = merged.select(F.col("user_id").alias("id"))
    shop.users.join(gone, "id", "left_anti").select(shop.users.columns).write.parquet(f"{folder}/users")
    owner = F.coalesce("kept_user_id", "user_id").alias("user_id")
    (skew_safe_join(shop.orders, merged, "user_id", "left", salt_by=["id"])
     .select(*(owner if name == "user_id" else name for name in shop.orders.columns)).write.parquet(f"{folder}/orders"))
    orders = shop.orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders_moved"))
    return merged.join(orders, "user_id", "left").select(
        "user_id", "kept_user_id", F.coalesce("orders_moved", F.lit(0)).alias("orders_moved")).orderBy("user_id")


MERGE_DUPLICATE_USERS_SQL = """
WITH u AS (SELECT id, min(id) OVER (PARTITION BY lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g'))) AS kept FROM shop_users)
SELECT u.id AS user_id, u.kept AS kept_user_id, count(o.id) AS orders_moved
FROM u LEFT JOIN shop_orders o ON o.user_id = u.id WHERE u.id <> u.kept
GROUP BY u.id, u.kept ORDER BY u.id
"""


#: What erased rows hold.  The address ends in a domain that is reserved for names that never exist.
ERASED_NAME, ERASED_HASH, ERASED_EMAIL = "Erased user", "!", "erased-%d-%d@erased.invalid"


def users_to_erase(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct ids of the users named by delete requests and of all other accounts with their emails."""
    asked = requests.where("target = 'user'").select(F.col("target_id").alias("id")).distinct()
    emails = users.select("id", normalized_email())
    found = emails.join(asked, "id", "left_semi")
    same_email = emails.join(found.select("normalized").distinct(), "normalized", "left_semi")
    return found.select("id").union(same_email.select("id")).distinct()


def erase_personal_data(users: DataFrame, requests: DataFrame, folder: str) -> DataFrame:
    """Write users to ``folder/users`` with email, name and password hash of those who asked for it replaced.

    The new values depend on the user's id alone, apart from a number in the
    email: it is raised where another user, whose data stay, already has the
    address.  Returns every user's email and name afterwards.
    """
    spark = users.sparkSession
    users_to_erase(users, requests).write.parquet(f"{folder}/erased")
    gone = spark.read.schema("id long").parquet(f"{folder}/erased")
    parts = r"^erased-(\d{1,18})-(\d{1,9})@erased\.invalid$"
    taken = (users.join(gone, "id", "left_anti").select("id", normalized_email()).where(F.col("normalized").rlike(parts))
             .select(F.col("id").alias("holder"), *(F.regexp_extract("normalized", parts, group).cast("long").alias(name)
                                                    for group, name in ((1, "id"), (2, "number"))))
             .where("holder <> id").groupBy("id").agg((F.max("number") + 1).alias("free")))
    marked = gone.join(taken, "id", "left").select("id", F.coalesce("free", F.lit(0)).alias("free"))
    new = {"email": F.format_string(ERASED_EMAIL, "id", "free"), "name": F.lit(ERASED_NAME), "password_hash": F.lit(ERASED_HASH)}
    columns = [F.when(F.col("free").isNotNull(), new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in users.columns]
    users.join(marked, "id", "left").select(*columns).write.parquet(f"{folder}/users")
    after = spark.read.schema(users.schema).parquet(f"{folder}/users").select(F.col("id").alias("user_id"), "email", "name")
    erased = gone.select(F.col("id").alias("user_id"), F.lit(True).alias("erased"))
    return after.join(erased, "user_id", "left").na.fill(False, ["erased"]).orderBy("user_id")


ERASE_PERSONAL_DATA_SQL = """
WITH u AS (SELECT *, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS normalized,
                  id IN (SELECT target_id FROM delete_requests WHERE target = 'user') AS asked FROM shop_users),
e AS (SELECT *, asked OR normalized IN (SELECT normalized FROM u WHERE asked) AS erased FROM u)
SELECT id AS user_id, CASE WHEN erased THEN 'erased-' || id || '-0@erased.invalid' ELSE email END AS email,
       CASE WHEN erased THEN 'Erased user' ELSE name END AS name, erased
FROM e ORDER BY id
"""

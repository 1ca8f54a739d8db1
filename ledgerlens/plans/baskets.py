"""Products that are bought together, and recommendations drawn from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.operators.patterns import present_in, skew_safe_join
from ledgerlens.session import ensure_checkpoint_dir
from ledgerlens.sources.schemas import CANCELLED
from ledgerlens.sources.tables import Shop


def products_by_order(shop: Shop) -> DataFrame:
    """Distinct (order_id, product_id) of orders that are not cancelled and known products, kept for several uses."""
    ensure_checkpoint_dir(shop.orders.sparkSession)
    orders = shop.orders.where(F.col("status") != CANCELLED).select(F.col("id").alias("order_id"))
    products = shop.products.select(F.col("id").alias("product_id"))
    known = shop.order_items.select("order_id", "product_id").distinct().join(orders, "order_id", "left_semi")
    return skew_safe_join(known, products, "product_id", salt_by=["order_id"]).select("order_id", "product_id").checkpoint()


def counted_pairs(sold: DataFrame, min_orders: int) -> DataFrame:
    """Pairs of products that at least ``min_orders`` orders have in common, with the orders of each (``a``, ``b``).

    A pair is never in more orders than either of its products, so products
    of fewer orders are left out before pairs are formed.  Pairs are formed
    within an order and counted by both ids, which deals those of a very
    popular product to all tasks.
    """
    orders_with = sold.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders).checkpoint()

    often = skew_safe_join(sold, orders_with.select("product_id"), "product_id", salt_by=["order_id"])
    baskets = often.groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("ids"))
    firsts = baskets.select("ids", F.posexplode("ids").alias("at", "product_a"))
    pairs = firsts.select("product_a", F.explode(F.slice("ids", F.col("at") + 2, F.size("ids"))).alias("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")).where(
        F.col("orders_together") >= min_orders)

    def held(name: str) -> DataFrame:
        return orders_with.select(F.col("product_id").alias(f"product_{name}"), F.col("n").alias(name))

    of_a = skew_safe_join(together, held("a"), "product_a", salt_by=["product_b"], counts_from=together)
    return skew_safe_join(of_a, held("b"), "product_b", salt_by=["product_a"], counts_from=together)


def frequent_product_pairs(shop: Shop, min_orders: int = 3) -> DataFrame:
    """Every pair of products that at least ``min_orders`` orders have in common, and its lift.

    Cancelled orders and unknown products do not count.
    """
    sold = products_by_order(shop)
    all_orders = sold.agg(F.count_distinct("order_id")).scalar()
    lift = F.col("orders_together") * all_orders.cast("double") / (F.col("a") * F.col("b"))
    return counted_pairs(sold, min_orders).select("product_a", "product_b", "orders_together", lift.alias("lift"))


FREQUENT_PRODUCT_PAIRS_SQL = """
WITH s AS (SELECT DISTINCT order_id, product_id FROM shop_order_lines
           WHERE order_id IN (SELECT id FROM shop_orders WHERE status <> 'cancelled')
             AND product_id IN (SELECT id FROM shop_products)),
n AS (SELECT product_id, count(*) AS n FROM s GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
      FROM s x JOIN s y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT p.*, orders_together * (SELECT count(DISTINCT order_id) FROM s)::DOUBLE / (a.n * b.n) AS lift
FROM p JOIN n a ON a.product_id = product_a JOIN n b ON b.product_id = product_b
ORDER BY product_a, product_b
"""


def companions(pairs: DataFrame, per_product: int) -> DataFrame:
    """For each product the ``per_product`` others with the greatest lift, ties by lowest id: product_id, found.

    Among the pairs of one product the lift grows with the share of the other
    product's orders that hold both.  The shares are compared as decimals of 24
    places, which tell any two apart for up to 10^12 orders.
    """
    share = F.col("orders_together").cast("decimal(13,0)") * F.lit("1" + "0" * 24).cast("decimal(25,0)") / F.col("n").cast("decimal(13,0)")
    sides = [pairs.select(F.col(f"product_{x}").alias("product_id"), F.col(f"product_{y}").alias("companion"), F.col(y).alias("n"),
                          "orders_together") for x, y in ("ab", "ba")]
    best = Window.partitionBy("product_id").orderBy(F.desc("share"), "companion")
    ranked = sides[0].union(sides[1]).withColumn("share", share).withColumn("place", F.row_number().over(best))
    return ranked.where(F.col("place") <= per_product).groupBy("product_id").agg(
        F.collect_list(F.struct("companion", "orders_together")).alias("found"))


def recommend_products(shop: Shop, count: int = 5, per_product: int = 10, min_orders: int = 3) -> DataFrame:
    """Up to ``count`` products for each user that they have not bought, from the companions of those they have.

    A product scores the number of orders that it shares with each bought
    product whose companion it is.  Spark cuts every user's candidates to the
    best ones before it brings them together, so very active users are no burden.
    """
    sold = products_by_order(shop)
    buyers = shop.orders.select(F.col("id").alias("order_id"), "user_id")
    bought = sold.join(buyers, "order_id").select("user_id", "product_id").distinct().checkpoint()
    near = companions(counted_pairs(sold, min_orders), per_product)
    offers = (skew_safe_join(bought, near, "product_id", salt_by=["user_id"]).select("user_id", F.explode("found").alias("f"))
              .select("user_id", F.col("f.companion").alias("product_id"), F.col("f.orders_together").alias("score")))
    # A product that was bought has a row without a score, which rules it out.
    scored = offers.union(bought.select("user_id", "product_id", F.lit(None).cast("long"))).groupBy("user_id", "product_id").agg(
        F.sum("score").alias("score"), F.count_if(F.col("score").isNull()).alias("owned")).where("owned = 0")
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    return present_in(ranked, "user_id", shop.users).select("user_id", "rank", "product_id", "score")


RECOMMEND_PRODUCTS_SQL = """
WITH s AS (SELECT DISTINCT order_id, user_id, product_id FROM shop_order_lines l JOIN shop_orders o ON o.id = l.order_id
           WHERE status <> 'cancelled' AND product_id IN (SELECT id FROM shop_products)),
n AS (SELECT product_id, count(*) AS n FROM s GROUP BY product_id),
p AS (SELECT x.product_id, y.product_id AS companion, count(*) AS together
      FROM s x JOIN s y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2 HAVING count(*) >= 3),
c AS (SELECT p.* FROM p JOIN n ON n.product_id = companion
      QUALIFY row_number() OVER (PARTITION BY p.product_id ORDER BY together::DOUBLE / n DESC, companion) <= 10),
b AS (SELECT DISTINCT user_id, product_id FROM s WHERE user_id IN (SELECT id FROM shop_users)),
r AS (SELECT user_id, companion AS product_id, CAST(sum(together) AS BIGINT) AS score FROM b JOIN c USING (product_id)
      WHERE (user_id, companion) NOT IN (SELECT (user_id, product_id) FROM b) GROUP BY 1, 2)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS rank, product_id, score
FROM r QUALIFY rank <= 5 ORDER BY user_id, rank
"""

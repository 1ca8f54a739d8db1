"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir


def _hook(links: DataFrame, only_smaller: bool) -> DataFrame:
    """One step: point the neighbours of every node at the smallest id near it.

    ``links`` has (node, other).  With ``only_smaller`` a node moves its
    smaller neighbours and itself, otherwise its larger neighbours.  The
    minimum is combined before the shuffle, and the join has one row per node
    on one side, so that Spark can split a node with very many links.
    """
    if not only_smaller:
        links = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    moved = links.join(least, "node")
    if only_smaller:
        moved = moved.select(F.col("other").alias("node"), F.col("least").alias("other")).union(
            least.select("node", F.col("least").alias("other")))
    else:
        moved = moved.where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.where("node > other").distinct()


def component_of(links: DataFrame) -> DataFrame:
    """(node, component) for every node that is not the smallest of its component.

    ``links`` has two columns of ids, in either order; rows with NULL and
    links of a node to itself are ignored.  The two steps alternate until
    every node points at the smallest id it can reach, after a number of
    rounds that grows with the logarithm of the component sizes.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(name) for name in links.columns)
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where("node > other")
    links = links.distinct().checkpoint()
    state = None
    while True:
        links = _hook(_hook(links, only_smaller=False), only_smaller=True).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select("node", F.col("other").alias("component"))
        state = now

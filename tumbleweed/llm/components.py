"""Connected components of a graph that is too large for one machine.

Two steps alternate: every node links its larger neighbours to its smallest one, then its smaller
neighbours and itself to the smallest. Each keeps components as they are and shortens paths, so
a few rounds turn every component into a star around its smallest node. A node's smallest neighbour
is a minimum that tasks aggregate before any shuffle, so hubs cost no more than other nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumbleweed.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (the smallest node reachable) for every node of ``edges``.

    ``edges`` has the columns ``a`` and ``b`` of one ordered type. Direction, repeats and loops
    don't matter; rows with a null end are no edges.
    """
    links = edges.where("a is not null and b is not null").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    )
    links = materialize(links.where("u != v").distinct())
    before = None
    while True:
        links = small_star(large_star(links))
        links = materialize(links)
        # The stars are done when neither the links nor the roots they point at change.
        after = links.agg(
            F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if after == before:
            break
        before = after
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()

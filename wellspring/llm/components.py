"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wellspring.session import reliable_checkpoint


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has columns ``a`` and ``b`` of one orderable type. Returns ``node`` and ``root`` for each node but the
    roots themselves; a node without links, or linked only to itself, has no row. Links are rewired towards the
    smallest neighbour, first of the larger nodes and then of the smaller ones, until only stars are left: a
    logarithmic number of rounds in practice. Each round is checkpointed, so a lost executor repeats one round only.
    Minima are aggregated before the shuffle, and a hub's links are never gathered in one row.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = reliable_checkpoint(links)
    before = _state(links)
    while before[0]:
        # Larger neighbours of every node move to its smallest neighbour.
        both = links.union(links.select(F.col("b"), F.col("a")).toDF("a", "b"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        # Smaller neighbours of every node, and the node itself, move to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = reliable_checkpoint(small.union(least.toDF("a", "b")).distinct())
        after = _state(links)
        if after == before:
            break
        before = after
    return links.toDF("node", "root")

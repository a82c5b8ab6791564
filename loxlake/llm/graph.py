"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Links that one task handles at least; a small graph would else leave little but empty files on every disk.
TASK_LINKS = 100_000


def _nearest(pairs: DataFrame) -> DataFrame:
    """For each node ``a``, the smallest of itself and its neighbours ``b``."""
    return pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has columns ``a`` and ``b`` of one integer type. Returns one row (``node``,
    ``component``) per node that has a link to another one; links of a node to itself and
    rows with nulls say nothing. Each round hangs every node below the smallest node it knows
    (first among larger, then among smaller neighbours) until nothing moves; the number of
    rounds grows with the logarithm of the longest chain. A round is checkpointed to the
    shared folder, so a lost executor costs no more than the round in progress.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = edges.checkpoint()
    before, tasks = None, edges.count() // TASK_LINKS + 1
    edges = edges.coalesce(tasks)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").coalesce(tasks).distinct().coalesce(tasks)
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        low = low.coalesce(tasks)
        small = large.join(low, "a").coalesce(tasks)
        edges = (small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.select("a", F.col("low").alias("b")))
                 .where("a <> b").distinct().coalesce(tasks).checkpoint())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return _stars(edges)
        before = state


def _stars(edges: DataFrame) -> DataFrame:
    """Every link now joins a node to its component's smallest node, which joins its own component."""
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())

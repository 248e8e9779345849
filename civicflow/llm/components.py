"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.session import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (``a``, ``b``, of one orderable type) to its component's root.

    Returns ``node`` and ``root``, the smallest node it can reach, for all nodes but the roots
    themselves. Links from a node to itself and links with nulls say nothing and are left out.

    Two rewrites alternate until nothing changes: every node first points its larger
    neighbours, then its smaller ones, at the smallest node it knows. Each round is two grouped
    minima and two joins over the links alone; components shrink to stars in a number of
    rounds that grows with the logarithm of their width. The links of each round go to the
    checkpoint folder, so a lost executor costs one round at most.
    """
    shared_root(links.sparkSession)
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    stars = links.where("a <> b").select(larger, smaller).distinct().checkpoint()
    before = None
    while before != (now := _signature(stars)):
        before = now
        both = stars.union(stars.select(F.col("b"), F.col("a"))).toDF("a", "b")
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        outer = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = outer.groupBy("a").agg(F.min("b").alias("least"))
        inner = outer.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = inner.union(least).toDF("a", "b").distinct().checkpoint()
    return stars.toDF("node", "root")


def _signature(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

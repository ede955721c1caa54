"""Classes of rows that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import keep


def linked_classes(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``(a, b)``; the root is the class's smallest node.

    Alternates two steps until nothing changes: every node hangs its larger neighbours, then its
    smaller ones, on the smallest node it knows.  That takes about as many rounds as the logarithm
    of the longest chain, and all links of a class end at its root.  A much-linked node's rows are
    joined, never gathered, so adaptive execution can split them.
    """
    links = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        up = (both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
              .where("a != b").distinct())
        lowest = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        links = keep(down.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if seen == state:
            break
        state = seen
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())

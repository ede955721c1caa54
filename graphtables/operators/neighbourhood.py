"""Two-hop neighbourhood operators: reciprocity, followers of followers, suggestions.

Every grouping here is keyed by a pair of ids (or de-duplicated on a pair before it is
counted per user), so even an account that takes part in a third of all edges is spread
over all tasks; two-hop pairs come from :mod:`.two_steps`, in tasks of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..graph import Graph
from ..session import keep
from .ranking import top_k_per_group
from .two_steps import pairs_through


def distinct_links(graph: Graph, self_loops: bool = True) -> DataFrame:
    """Distinct ``(src, dst)`` pairs of the edge table."""
    e = graph.edges.select("src", "dst")
    if not self_loops:
        e = e.where(F.col("src") != F.col("dst"))
    return e.distinct()


def mutual_pairs(graph: Graph) -> DataFrame:
    """``(user_a, user_b, a_to_b, b_to_a)`` for ``a < b`` following each other.

    Edge rows are counted per directed pair, then folded onto the unordered pair; no join.
    """
    per_dir = graph.edges.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    a, b = F.least("src", "dst"), F.greatest("src", "dst")
    folded = per_dir.groupBy(a.alias("user_a"), b.alias("user_b")).agg(
        F.sum(F.when(F.col("src") < F.col("dst"), F.col("n")).otherwise(0)).cast("bigint").alias("a_to_b"),
        F.sum(F.when(F.col("src") > F.col("dst"), F.col("n")).otherwise(0)).cast("bigint").alias("b_to_a"))
    return folded.where((F.col("a_to_b") > 0) & (F.col("b_to_a") > 0))


def two_hop_sources(graph: Graph) -> DataFrame:
    """Distinct ``(id, w)``: ``w`` reaches ``id`` in exactly two follow steps, ``w != id``."""
    links = keep(distinct_links(graph), "links")
    return pairs_through(links.select(F.col("dst").alias("id"), F.col("src").alias("via")),
                         links.select(F.col("dst").alias("via"), F.col("src").alias("to")),
                         wanted=lambda id, to: to != id).select("id", F.col("to").alias("w"))


def two_hop_follower_counts(graph: Graph) -> DataFrame:
    """``(id, second_degree_followers)`` for users with at least one."""
    return two_hop_sources(graph).groupBy("id").agg(F.count(F.lit(1)).alias("second_degree_followers"))


def friend_of_friend_suggestions(graph: Graph, k: int = 5) -> DataFrame:
    """``(user_id, position, candidate, score)``: up to ``k`` accounts followed by the accounts a
    user follows, that the user does not follow yet.

    ``score`` counts the distinct intermediaries.  Ties go to the smallest candidate.
    Self-loops never act as a step.  The per-user top-k keeps at most ``k`` rows per user in
    each map task before the shuffle (Spark plans ``row_number() <= k`` as a window group
    limit on both sides of the exchange).
    """
    links = keep(distinct_links(graph, self_loops=False), "links")
    followed = links.select(F.col("src").alias("id"), F.col("dst").alias("to"))
    pairs = pairs_through(followed.withColumnRenamed("to", "via"), followed.withColumnRenamed("id", "via"),
                          {"followed": followed}, lambda id, to: to != id)
    fresh = pairs.where("not followed").select(F.col("id").alias("user_id"), F.col("to").alias("candidate"), F.col("paths").alias("score"))
    return top_k_per_group(fresh, "user_id", [F.desc("score"), F.asc("candidate")], k).select("user_id", "position", "candidate", "score")

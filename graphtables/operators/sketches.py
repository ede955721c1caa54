"""Approximate statistics of the follow graph with bounded memory per task.

* Distinct counts use HLL sketches (``hll_sketch_agg``): they merge across map tasks, stay
  exact-sized lists for small sets and grow to at most ``2**lg_k`` registers, however hot
  the account.
* In-degree quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna summary) with
  a rank error of ``1 / accuracy``.
* Heavy hitters use Spark's frequent-items summary (bounded by ``1 / support`` counters per
  task) to find candidates, then count just those candidates exactly in one more scan with a
  broadcast of at most ``1 / support`` keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..graph import Graph

LG_K = 12  # 4096 registers: relative standard error about 1.6 %


def approx_distinct_followers(graph: Graph, lg_k: int = LG_K) -> DataFrame:
    """``(id, followers_estimate)``: estimated distinct followers per followed user."""
    e = graph.edges.select("src", "dst")
    return e.groupBy(F.col("dst").alias("id")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("src", lg_k)).cast("double").alias("followers_estimate"))


def follower_sketches(graph: Graph, lg_k: int = LG_K) -> DataFrame:
    """``(id, sketch)``: an HLL sketch of each followed user's followers."""
    return graph.edges.groupBy(F.col("dst").alias("id")).agg(F.hll_sketch_agg("src", lg_k).alias("sketch"))


def approx_second_degree_followers(graph: Graph, lg_k: int = LG_K) -> DataFrame:
    """``(id, estimate)``: estimated distinct followers-of-followers, the user excluded.

    Each user's follower sketch travels along its out-edges and the sketches arriving at a
    user are unioned (a partial aggregate).  The user itself is in that union exactly when it
    has a reciprocal follow or a self-loop; that indicator is computed exactly and
    subtracted.  Users whose exact value is 0 have small sets, where the sketches are exact,
    so they are the ones estimated at 0 and left out.
    """
    sk = follower_sketches(graph, lg_k).withColumnRenamed("id", "src")
    links = graph.edges.select("src", "dst").distinct()
    unioned = links.join(sk, "src").groupBy(F.col("dst").alias("id")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("raw"))
    back = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    reciprocal = links.join(back, ["src", "dst"], "left_semi").select(F.col("src").alias("id")).distinct()
    inside = reciprocal.withColumn("self_in", F.lit(1.0))
    out = unioned.join(inside, "id", "left").select(
        "id", (F.col("raw") - F.coalesce(F.col("self_in"), F.lit(0.0))).alias("estimate"))
    return out.where(F.col("estimate") >= 0.5)


def in_degree_quantiles(graph: Graph, probabilities: list[float] | None = None,
                        accuracy: int = 100_000) -> DataFrame:
    """``(p, in_degree)``: approximate quantiles of in-degree over users with an in-edge."""
    probs = probabilities or [0.5, 0.9, 0.99, 0.999]
    indeg = graph.edges.groupBy("dst").agg(F.count(F.lit(1)).alias("d"))
    q = indeg.agg(F.percentile_approx("d", probs, accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("q").alias("in_degree"))
    return q.select(F.explode(pairs).alias("x")).select(F.col("x.p").alias("p"),
                                                         F.col("x.in_degree").cast("bigint").alias("in_degree"))


def heavy_hitters(graph: Graph, min_share: float = 0.01, support: float | None = None) -> DataFrame:
    """``(id, share_estimate)`` for users receiving at least ``min_share`` of all edge rows.

    The frequent-items pass keeps every id above ``support`` (default half of ``min_share``)
    among its candidates; the second pass counts the candidates exactly, so the reported
    shares are exact.
    """
    sup = support if support is not None else min_share / 2
    e = graph.edges.select("dst")
    cands = e.stat.freqItems(["dst"], sup).select(F.explode("dst_freqItems").alias("dst"))
    total = e.count()
    if total == 0:
        return cands.select(F.col("dst").alias("id"), F.lit(0.0).alias("share_estimate")).where(F.lit(False))
    counts = e.join(F.broadcast(cands), "dst", "left_semi").groupBy("dst").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("dst").alias("id"), (F.col("n") / F.lit(float(total))).alias("share_estimate")).where(
        F.col("share_estimate") >= min_share)


def edge_sample(graph: Graph, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each edge row kept with probability ``fraction``, the same rows for the same seed and table.

    The draw is a hash of the seed, the row and its number among equal rows, so it does not depend
    on how the table is split into files, tasks or sessions.
    """
    columns = graph.edges.columns
    numbered = graph.edges.groupBy(*columns).agg(F.count("*").alias("copies")).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    draw = F.pmod(F.xxhash64(F.lit(seed), *columns, "copy"), F.lit(1 << 30))
    return numbered.where(draw < int(fraction * (1 << 30))).select(*columns)

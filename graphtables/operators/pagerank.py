"""PageRank with a convergence tolerance, by the delta rule.

Every vertex starts with ``rank = delta = reset`` (0.15).  In each round every vertex whose
``delta > tol`` sends ``delta / out_degree`` along each of its out-edge rows (parallel edges
and self-loops count; edge attributes are ignored).  A vertex that receives messages sets
``delta = (1 - reset) * sum`` and adds it to its rank; the others go quiet.  The loop ends
when nobody sends.  Ranks are finally rescaled to sum to the number of vertices.

How it runs on Spark
--------------------
* The edge table is reduced once to ``(src, dst, share)`` with ``share = 1 / out_degree``:
  out-degrees are a partial aggregate and are joined back on ``src``; the result is cached
  by ``src`` and in its order, so every round shuffles and sorts only its frontier, never the edges.
* A round touches only the vertices that changed: the frontier ``(id, delta)`` of the last
  round is joined to the edges, messages are summed per destination (partial aggregation, so
  a celebrity receiving a tenth of all messages is pre-summed on every map task), and the
  new deltas are written as the round's table.  No round rewrites the full rank table.
* ``rank(v) = reset + sum of v's deltas over all rounds``, so the final ranks are one
  aggregation over the round tables, left-joined to the vertex ids.
* Each round is committed to the durable round store, so a stopped job resumes after the
  last committed round and lineage never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..graph import Graph
from ..session import keep
from .rounds import RoundStore
from .spread import SpreadEdges

RESET = 0.15


def edge_shares(edges: DataFrame) -> DataFrame:
    """``(src, dst, share)``: each edge row carries ``1 / out_degree(src)``."""
    e = edges.select("src", "dst")
    out = e.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    return e.join(out, "src").select("src", "dst", (F.lit(1.0) / F.col("_deg")).alias("share"))


def pagerank(graph: Graph, tol: float, reset: float = RESET, state_dir: str | None = None,
             max_rounds: int = 10_000) -> DataFrame:
    """``(id, rank)`` for every vertex of ``graph``.

    ``state_dir`` names the folder of a run to resume; by default a fresh folder below the
    checkpoint folder is used.  Raises if the loop has not converged after ``max_rounds``.
    """
    if not tol > 0:
        raise ValueError("tol must be positive")
    spark = graph.edges.sparkSession
    store = RoundStore(spark, "pagerank", state_dir, {"tol": tol, "reset": reset},
                       {"delta": {"active": F.col("delta") > tol}}, graph.edges)
    damping = 1.0 - reset
    # Kept, since a part of a graph may be costly to select and is read several times.
    with SpreadEdges(edge_shares(keep(graph.edges.select("src", "dst"), "pagerank-edges"))) as shares:
        r = store.last_round("delta")
        if r is None:
            r, active = 0, 0
            if reset > tol:
                # Round 1: every vertex is active with delta = reset.
                msgs = shares.edges.groupBy(F.col("dst").alias("id")).agg(
                    (F.sum("share") * F.lit(reset * damping)).alias("delta"))
                r, active = 1, store.commit(1, "delta", msgs)["active"]
        else:
            active = store.stats("delta", r)["active"]
        while active > 0:
            if r >= max_rounds:
                raise RuntimeError(f"PageRank did not converge within {max_rounds} rounds")
            frontier = store.read("delta", r).where(F.col("delta") > tol).withColumnRenamed("id", "src")
            msgs = (shares.leaving(frontier)
                    .groupBy(F.col("dst").alias("id"))
                    .agg((F.sum(F.col("delta") * F.col("share")) * F.lit(damping)).alias("delta")))
            r += 1
            active = store.commit(r, "delta", msgs)["active"]

    ids = graph.vertices.select("id")
    deltas = store.read_all_or_none("delta")
    if deltas is None:
        ranks = ids.withColumn("rank", F.lit(reset))
    else:
        gained = deltas.groupBy("id").agg(F.sum("delta").alias("_gain"))
        ranks = ids.join(gained, "id", "left").select(
            "id", (F.lit(reset) + F.coalesce(F.col("_gain"), F.lit(0.0))).alias("rank"))
    return rescale(keep(ranks, "pagerank-ranks"))


def rescale(ranks: DataFrame) -> DataFrame:
    """Scale ranks so they sum to the number of vertices.

    The total and the count come from one global aggregate; only those two numbers reach the
    driver, and the scaling is a projection.
    """
    totals = ranks.agg(F.sum("rank").alias("total"), F.count(F.lit(1)).alias("n")).first()
    if not totals["n"]:
        return ranks.select("id", "rank")
    factor = float(totals["n"]) / float(totals["total"])
    return ranks.select("id", (F.col("rank") * F.lit(factor)).alias("rank"))


def sort_by_rank(ranks: DataFrame, k: int | None = None) -> DataFrame:
    """Ranks in descending order, ties to the smallest id; the first ``k`` if given."""
    ordered = ranks.orderBy(F.desc("rank"), F.asc("id"))
    return ordered.limit(k) if k is not None else ordered

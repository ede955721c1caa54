"""Connected components, ignoring or respecting the direction of edges.

Both rest on the loop of :mod:`graphtables.operators.labels`, in which every vertex ends up with the
lowest label that reaches it.

*Weak* components send every vertex's own id both ways.

*Strong* components are found by reach in both directions.  What a pivot reaches and is also reached
by is its component.  The first pivot is a vertex with many edges in and out, whose component is
usually by far the largest.  After that, every vertex left is a pivot at once: each takes the first
pivot, in a random order, that reaches it, and only edges within such a region matter from then on.
A random order keeps the number of passes near the logarithm of the longest chain of components.
Vertices that nothing enters or leaves are components of their own and are trimmed before each further pass.
With one pivot, what it reaches and what reaches it are found apart, so the first pass, which has most of
the edges, never looks up regions for them and takes what is left from their cached copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..graph import Graph
from ..session import keep, new_state_dir
from .labels import label_store, lowest_labels
from .rounds import RoundStore
from .spread import SpreadEdges

def _lowest_labels(edges: DataFrame, seeds: DataFrame, job: str, state_dir: str | None) -> DataFrame:
    """``(id, label)`` for every vertex that a seed reaches: the lowest label of those seeds."""
    store = label_store(edges, job, state_dir)
    with SpreadEdges(edges) as spread:
        return lowest_labels(spread, seeds, store)


def connected_components(graph: Graph, state_dir: str | None = None) -> DataFrame:
    """``(id, component)``: component is the smallest id of the vertex's connected set."""
    ends = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both_ways = graph.edges.where("src != dst").select(F.inline(ends)).distinct()
    seeds = graph.vertices.select("id", F.col("id").alias("label"))
    return _lowest_labels(both_ways, seeds, "components", state_dir).select("id", F.col("label").alias("component"))


def _trimmed(edges: DataFrame) -> DataFrame:
    """The edges that come from a vertex with edges in and go to a vertex with edges out."""
    entered, left = edges.select(F.col("dst").alias("src")).distinct(), edges.select(F.col("src").alias("dst")).distinct()
    return edges.join(entered, "src", "left_semi").join(left, "dst", "left_semi").select("src", "dst")


def _central_vertex(edges: DataFrame) -> DataFrame:
    """The vertex whose edges in and out are both many, with the label 0."""
    degrees = edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i"))))).groupBy("id").agg(
        F.least(F.sum("o"), F.sum("i")).alias("n"))
    return degrees.orderBy(F.desc("n"), "id").limit(1).select("id", F.lit(0).cast("bigint").alias("label"))


def _commit_found(store: RoundStore, n: int, found: DataFrame) -> DataFrame:
    """Write the components of pass ``n``, one for each label, and return the ids in them."""
    if "found" not in store.tables(n):
        lowest = found.groupBy("label").agg(F.min("id").alias("component"))
        store.commit(n, "found", found.join(lowest, "label").select("id", "component"))
    return store.read("found", n).select("id")


def strongly_connected_components(graph: Graph, state_dir: str | None = None) -> DataFrame:
    """``(id, component)``: the smallest id among the vertices that reach this one and are reached by it.

    Weights, repeated edges and self-loops do not matter.  A vertex on no cycle with others is its own
    component.
    """
    base = state_dir or new_state_dir(graph.edges.sparkSession, "strong-components")
    store = RoundStore(graph.edges.sparkSession, "strong-components", base, {}, {"edges": {"size": F.lit(True)}},
                       graph.edges.select("src", "dst") if state_dir else None)
    n = store.last_round("edges") or 0
    while n == 0 or store.stats("edges", n)["size"]:
        # Repeated edges reach no further, so they need no shuffle to be dropped.
        edges = store.read("edges", n) if n else graph.edges.where("src != dst").select("src", "dst")
        # The hash gives every id a place of its own in an order that has nothing to do with the graph.
        seeds = (_central_vertex(edges) if n == 0 else
                 edges.select(F.col("src").alias("id")).distinct().withColumn("label", F.xxhash64("id")))
        if "seeds" not in store.tables(n):
            store.commit(n, "seeds", seeds)
        seeds = store.read("seeds", n)
        reached = _lowest_labels(edges, seeds, "forward", f"{base}/forward-{n}")
        if n == 0:
            turned = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
            with SpreadEdges(turned) as spread:
                reaching = lowest_labels(spread, seeds, label_store(turned, "backward", f"{base}/backward-0"))
                done = _commit_found(store, 0, reaching.join(reached.select("id"), "id", "left_semi"))
                left = spread.edges.select("src").distinct().join(done.withColumnRenamed("id", "src"), "src", "left_anti")
                open_edges = keep(spread.leaving(left).select(F.col("dst").alias("src"), F.col("src").alias("dst")).join(
                    done.withColumnRenamed("id", "src"), "src", "left_anti"), "open-edges")
            n = 1
            store.commit(1, "edges", _trimmed(open_edges))
            continue
        if "inside" not in store.tables(n):
            # Edges between regions lie on no cycle.
            regions = edges.join(reached.select(F.col("id").alias("src"), "label"), "src").join(
                reached.select(F.col("id").alias("dst"), F.col("label").alias("other")), "dst")
            store.commit(n, "inside", regions.where("label = other").select("src", "dst", "label"))
        inside = store.read("inside", n)
        pivots = seeds.join(reached, ["id", "label"], "left_semi")
        backwards = inside.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        found = _lowest_labels(backwards, pivots, "backward", f"{base}/backward-{n}")
        done = _commit_found(store, n, found)
        open_edges = inside.select("src", "dst").join(done.withColumnRenamed("id", "src"), "src", "left_anti").join(
            done.withColumnRenamed("id", "dst"), "dst", "left_anti")
        n += 1
        store.commit(n, "edges", _trimmed(open_edges))
    found = store.read_all_or_none("found")
    ids = graph.vertices.select("id")
    if found is None:
        return ids.select("id", F.col("id").alias("component"))
    return ids.join(found.select("id", "component"), "id", "left").select("id", F.coalesce("component", "id").alias("component"))

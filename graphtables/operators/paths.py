"""Path operators: least-cost routes, hop distances, longest paths in DAGs, reachability.

All are frontier loops: a round joins only the vertices that changed in the last round to the
edge table (cached by ``src``, much-linked vertices dealt over several partitions), reduces the candidates per destination with
a partial aggregate, and commits the round's table to the durable round store.  A stopped
job resumes from its last committed round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..graph import Graph
from ..session import keep
from .labels import label_store, lowest_labels
from .rounds import RoundStore
from .spread import SpreadEdges


class CycleError(RuntimeError):
    """The operator needs an acyclic graph and found a cycle."""


# --- least-cost paths ---------------------------------------------------------------------

def shortest_paths(graph: Graph, source: int, weight: Column | str = "weight", with_routes: bool = True,
                   state_dir: str | None = None, max_rounds: int | None = None) -> DataFrame:
    """Least total weight from ``source`` to every vertex: ``(id, distance[, route])``.

    ``distance`` is null for unreachable vertices (and for all when ``source`` is not a
    vertex); ``route`` lists the ids from the source to the vertex, both ends included, empty
    when unreachable.  Edges with a null weight are ignored.  Among equally cheap routes the
    one with fewest edges wins, then the lexicographically smallest id list.

    Distances come first, by Bellman-Ford with a frontier: a vertex re-sends only when its distance
    dropped.  Weights may be negative; a negative cycle makes the loop exceed the
    vertex count, which raises.  Routes are laid afterwards, so each is written once.
    """
    w = F.col(weight) if isinstance(weight, str) else weight
    edges = graph.edges.select("src", "dst", w.cast("double").alias("w")).where(F.col("w").isNotNull())
    ids = keep(graph.vertices.select("id"), "path-vertices")
    store = label_store(graph.edges, "shortest-paths", state_dir, {"source": source, "routes": with_routes, "weight": str(weight)},
                        {"routes": {"size": F.lit(True)}})
    with SpreadEdges(edges) as spread:
        seed = ids.where(F.col("id") == F.lit(source)).select("id", F.lit(0.0).alias("label"))
        found = lowest_labels(spread, seed, store, F.col("label") + F.col("w"), ids.count() if max_rounds is None else max_rounds)
        if with_routes:
            found = found.join(_laid_routes(spread, found, source, store), "id", "left")
    out = ids.join(found.withColumnRenamed("label", "distance"), "id", "left")
    if not with_routes:
        return out.select("id", "distance")
    return out.select("id", "distance", F.coalesce("route", F.array().cast("array<bigint>")).alias("route"))


def _laid_routes(spread: SpreadEdges, distances: DataFrame, source: int, store: RoundStore) -> DataFrame:
    """``(id, route)``: of the cheapest routes the one with fewest edges, then the smallest id list.

    Only edges that end a cheapest route are followed, level by level from the source.  The first level
    that gets to a vertex has the fewest edges, and its smallest list continues a smallest one.
    """
    if not store.tables(0) & {"last-edges"}:
        ends = distances.select(F.col("id").alias("dst"), F.col("label").alias("best"))
        last = (spread.leaving(distances.withColumnRenamed("id", "src")).select("src", "dst", (F.col("label") + F.col("w")).alias("best"))
                .join(ends, ["dst", "best"]).select("src", "dst").distinct())
        store.commit(0, "last-edges", last)
    r = store.last_round("routes")
    if r is None:
        r = 0
        store.commit(0, "routes", distances.where(F.col("id") == F.lit(source)).select("id", F.array("id").alias("route")))
    if store.stats("routes", r)["size"]:
        with SpreadEdges(store.read("last-edges", 0)) as last:
            while store.stats("routes", r)["size"]:
                longer = last.leaving(store.read("routes", r).withColumnRenamed("id", "src")).select(
                    F.col("dst").alias("id"), F.array_append("route", F.col("dst")).alias("route"))
                seen = store.read_all("routes").select("id")
                r += 1
                store.commit(r, "routes", longer.join(seen, "id", "left_anti").groupBy("id").agg(F.min("route").alias("route")))
    return store.read_all("routes").select("id", "route")


def shortest_path_to(graph: Graph, source: int, target: int, weight: Column | str = "weight",
                     state_dir: str | None = None) -> DataFrame:
    """``(source, target, distance, route)``: one row if ``target`` is a vertex, else none."""
    sp = shortest_paths(graph, source, weight, True, state_dir)
    return sp.where(F.col("id") == F.lit(target)).select(
        F.lit(source).cast("bigint").alias("source"), F.col("id").alias("target"), "distance", "route")


# --- hop distances ------------------------------------------------------------------------

def hop_distances(graph: Graph, source: int, state_dir: str | None = None) -> DataFrame:
    """Fewest edges from ``source`` to every vertex: ``(id, hops)``, null when unreachable.

    Breadth-first by levels: level ``k+1`` is the successors of level ``k`` that no earlier
    level reached.  Each round writes only its new level.
    """
    spark = graph.edges.sparkSession
    edges = SpreadEdges(graph.edges.select("src", "dst").distinct())
    store = RoundStore(spark, "hop-distances", state_dir, {"source": source},
                       {"level": {"size": F.lit(True)}}, graph.edges)
    try:
        r = store.last_round("level")
        if r is None:
            seed = graph.vertices.where(F.col("id") == F.lit(source)).select("id")
            r, size = 0, store.commit(0, "level", seed)["size"]
        else:
            size = store.stats("level", r)["size"]
        while size > 0:
            frontier = store.read("level", r).withColumnRenamed("id", "src")
            seen = store.read_all("level").select("id")
            nxt = edges.leaving(frontier).select(F.col("dst").alias("id")).distinct().join(seen, "id", "left_anti")
            r += 1
            size = store.commit(r, "level", nxt)["size"]
    finally:
        edges.close()
    ids = graph.vertices.select("id")
    levels = store.read_all_or_none("level")
    if levels is None:
        return ids.withColumn("hops", F.lit(None).cast("bigint"))
    return ids.join(levels.select("id", F.col("round").alias("hops")), "id", "left")


# --- longest paths in a DAG ---------------------------------------------------------------

def longest_paths(graph: Graph, weight: Column | str | None = "weight", state_dir: str | None = None) -> DataFrame:
    """Costliest and deepest paths ending at each vertex of a DAG.

    Returns ``(id, distance, origin, hops, hop_origin)``.  An edge costs ``1 + weight``;
    ``distance`` is the greatest total cost of a path ending at the vertex (0 for none) and
    ``origin`` its first vertex, ties to fewest edges, then the smallest origin.  ``hops`` is
    the greatest number of edges on such a path and ``hop_origin`` its smallest first vertex.

    Round ``r`` holds, for every vertex with a path of exactly ``r`` edges ending there, the
    best such path (a max over in-edges of the round-``r-1`` values).  The set of vertices of
    round ``r+1`` is contained in that of round ``r``; in a DAG it empties after the depth, and
    if it ever stops shrinking while non-empty the graph has a cycle, which raises
    :class:`CycleError`.  Each vertex appears in as many rounds as its depth.
    """
    spark = graph.edges.sparkSession
    cost = F.lit(1).cast("bigint") if weight is None else (
        F.lit(1) + (F.col(weight) if isinstance(weight, str) else weight)).cast("bigint")
    edges = SpreadEdges(graph.edges.select("src", "dst", cost.alias("cost")))
    store = RoundStore(spark, "longest-paths", state_dir, {"weight": str(weight)},
                       {"paths": {"size": F.lit(True)}}, graph.edges)
    try:
        r = store.last_round("paths")
        if r is None:
            seed = graph.vertices.select("id", F.lit(0).cast("bigint").alias("distance"),
                                         F.col("id").alias("origin"), F.col("id").alias("hop_origin"))
            r, size = 0, store.commit(0, "paths", seed)["size"]
        else:
            size = store.stats("paths", r)["size"]
        previous = store.stats("paths", r - 1)["size"] if r > 0 else None
        while size > 0:
            if previous is not None and size == previous:
                raise CycleError("the graph has a cycle: paths of every length keep arriving")
            frontier = store.read("paths", r).withColumnRenamed("id", "src")
            ext = edges.leaving(frontier).select(
                F.col("dst").alias("id"),
                F.struct((F.col("distance") + F.col("cost")).alias("distance"), (-F.col("origin")).alias("neg_origin")).alias("w"),
                F.col("hop_origin"))
            nxt = ext.groupBy("id").agg(F.max("w").alias("w"), F.min("hop_origin").alias("hop_origin")).select(
                "id", F.col("w.distance").alias("distance"), (-F.col("w.neg_origin")).alias("origin"), "hop_origin")
            r += 1
            previous, size = size, store.commit(r, "paths", nxt)["size"]
    finally:
        edges.close()
    rounds = store.read_all_or_none("paths")
    if rounds is None:
        return graph.vertices.select("id").where(F.lit(False)).select(
            "id", *[F.lit(None).cast("bigint").alias(c) for c in ("distance", "origin", "hops", "hop_origin")])
    best = rounds.groupBy("id").agg(
        F.max(F.struct("distance", (-F.col("round")).alias("neg_edges"), (-F.col("origin")).alias("neg_origin"))).alias("w"),
        F.max(F.struct(F.col("round").alias("hops"), (-F.col("hop_origin")).alias("neg_hop_origin"))).alias("h"))
    return best.select("id", F.col("w.distance").alias("distance"), (-F.col("w.neg_origin")).alias("origin"),
                       F.col("h.hops").alias("hops"), (-F.col("h.neg_hop_origin")).alias("hop_origin"))


# --- reachability -------------------------------------------------------------------------

def descendant_counts(edges: DataFrame, state_dir: str | None = None) -> DataFrame:
    """For every vertex with out-edges: ``(id, descendants, depth)`` in a DAG.

    ``descendants`` counts the distinct vertices reachable by one or more edges and ``depth``
    is the greatest number of edges on such a path.  Round ``k`` holds the distinct pairs
    ``(ancestor, descendant)`` joined by a path of exactly ``k`` edges; pairs are keyed by
    both ids, so an ancestor with millions of descendants is spread over all tasks.  A pair
    whose two ends coincide proves a cycle and raises :class:`CycleError`.
    """
    spark = edges.sparkSession
    e = SpreadEdges(edges.select("src", "dst").distinct())
    store = RoundStore(spark, "descendants", state_dir, {},
                       {"pairs": {"size": F.lit(True), "loops": F.col("anc") == F.col("desc")}}, edges)
    try:
        r = store.last_round("pairs")
        if r is None:
            r, stats = 1, store.commit(1, "pairs", e.edges.select(F.col("src").alias("anc"), F.col("dst").alias("desc")))
        else:
            stats = store.stats("pairs", r)
        while stats["size"] > 0:
            if stats["loops"]:
                raise CycleError("the graph has a cycle: a vertex descends from itself")
            pairs = store.read("pairs", r).withColumnRenamed("desc", "src")
            nxt = e.leaving(pairs).select("anc", F.col("dst").alias("desc")).distinct()
            r += 1
            stats = store.commit(r, "pairs", nxt)
    finally:
        e.close()
    allp = store.read_all_or_none("pairs")
    if allp is None:
        return edges.sparkSession.createDataFrame([], "id bigint, descendants bigint, depth bigint")
    depth = allp.groupBy("anc").agg(F.max("round").alias("depth"))
    desc = allp.select("anc", "desc").distinct().groupBy("anc").agg(F.count(F.lit(1)).alias("descendants"))
    return desc.join(depth, "anc").select(F.col("anc").alias("id"), "descendants", F.col("depth").cast("bigint"))

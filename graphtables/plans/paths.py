"""Path and connectivity jobs over the follow graph.

A follow edge's weight is its cost; rows with a null weight are ignored by the weighted jobs
and used by the hop-count and component jobs.  When no source is given, the jobs start from
the user with the most outgoing follow rows (ties to the smallest id), found by one
aggregate; the default target is the most-followed user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import degrees as deg
from ..operators.components import connected_components
from ..operators.paths import hop_distances, shortest_path_to, shortest_paths
from ..operators.pregel import pregel
from .follow_graph import follow_edges_only, follow_graph


def default_source(spark: SparkSession, data_dir: str) -> int:
    """The id with the greatest out-degree (ties to the smallest id)."""
    row = deg.max_degree(follow_edges_only(spark, data_dir)).where(F.col("kind") == "out").first()
    if row is None:
        raise ValueError("the follow graph has no edges, so there is no default source")
    return row["id"]


def default_target(spark: SparkSession, data_dir: str) -> int:
    """The id with the greatest in-degree (ties to the smallest id)."""
    row = deg.max_degree(follow_edges_only(spark, data_dir)).where(F.col("kind") == "in").first()
    if row is None:
        raise ValueError("the follow graph has no edges, so there is no default target")
    return row["id"]


def shortest_routes_from_source(spark: SparkSession, data_dir: str, source: int | None = None,
                                state_dir: str | None = None) -> DataFrame:
    """Least total weight and the route from ``source`` to every user."""
    source = default_source(spark, data_dir) if source is None else source
    return shortest_paths(follow_graph(spark, data_dir, []), source, "weight", True, state_dir)


def shortest_route_to_target(spark: SparkSession, data_dir: str, source: int | None = None,
                             target: int | None = None, state_dir: str | None = None) -> DataFrame:
    """Least total weight and route from ``source`` to ``target`` (one row if it is a user)."""
    source = default_source(spark, data_dir) if source is None else source
    target = default_target(spark, data_dir) if target is None else target
    return shortest_path_to(follow_graph(spark, data_dir, []), source, target, "weight", state_dir)


def distances_by_vertex_program(graph, source: int, weight: str = "weight", max_rounds: int | None = None,
                                state_dir: str | None = None) -> DataFrame:
    """Least-cost distances as a vertex program: ``(id, distance)``, null when unreachable.

    The state is the best distance so far; an edge sends ``src + weight``, messages merge by ``min``, and a
    vertex takes only what beats its own distance.  Edges with a null weight never send.  The round cap defaults to a bound no correct run reaches without a
    negative cycle (the number of vertices).
    """
    inf = F.lit(float("inf"))
    cap = max_rounds if max_rounds is not None else graph.vertices.count() + 1
    cand = F.col("src_dist") + F.col(weight).cast("double")
    state = pregel(
        graph,
        init={"dist": F.when(F.col("id") == F.lit(source), F.lit(0.0)).otherwise(inf)},
        initial_message=inf,
        send=cand,
        merge=F.min,
        accept=F.col("msg") < F.col("dist"),
        update={"dist": F.least(F.col("dist"), F.col("msg"))},
        max_rounds=cap,
        edge_columns=[weight],
        state_dir=state_dir,
        job="distances",
    )
    return state.select("id", F.when(F.col("dist") < inf, F.col("dist")).alias("distance"))


def shortest_distances_only(spark: SparkSession, data_dir: str, source: int | None = None,
                            max_rounds: int | None = None, state_dir: str | None = None) -> DataFrame:
    """Distances only from ``source``, computed by the vertex-program loop."""
    source = default_source(spark, data_dir) if source is None else source
    return distances_by_vertex_program(follow_graph(spark, data_dir, []), source, "weight", max_rounds, state_dir)


def hop_distances_from_source(spark: SparkSession, data_dir: str, source: int | None = None,
                              state_dir: str | None = None) -> DataFrame:
    """Fewest follow edges from ``source`` to every user (weights ignored)."""
    source = default_source(spark, data_dir) if source is None else source
    return hop_distances(follow_graph(spark, data_dir, []), source, state_dir).select(
        "id", F.col("hops").cast("bigint").alias("hops"))


def weakly_connected_components(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every user labelled with the smallest id of its undirected connected set."""
    return connected_components(follow_graph(spark, data_dir, []), state_dir)


def oldest_upstream_age(spark: SparkSession, data_dir: str, max_rounds: int | None = None,
                        state_dir: str | None = None) -> DataFrame:
    """A user-supplied vertex program: the greatest age among the user and everyone who
    reaches the user along follow chains.

    Ages outside 0..119 are treated as unknown.  The state starts at the user's own age; an
    edge sends the follower's value, merged by ``max``, and the followed user takes it if it beats its own.
    Returns ``(id, age, oldest_upstream_age)``.
    """
    g = follow_graph(spark, data_dir, ["age"])
    clean_age = F.when(F.col("age").between(0, 119), F.col("age"))
    state = pregel(
        g,
        init={"age": F.col("age"), "best": clean_age},
        send=F.col("src_best"),
        accept=F.col("best").isNull() | (F.col("msg") > F.col("best")),
        merge=F.max,
        update={"best": F.greatest(F.col("best"), F.col("msg"))},
        max_rounds=max_rounds,
        state_dir=state_dir,
        job="oldest-upstream",
    )
    return state.select("id", "age", F.col("best").alias("oldest_upstream_age"))

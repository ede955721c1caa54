"""Degrees and neighbourhood aggregation.

Every count here is a hash aggregate with a partial (map-side) step, so an account that
receives a large share of all edges is reduced on each map task before the shuffle and never
concentrates raw edge rows in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..graph import Graph


def in_degrees(graph: Graph) -> DataFrame:
    """``(id, in_degree)`` for vertices with at least one incoming edge row."""
    return graph.edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(graph: Graph) -> DataFrame:
    """``(id, out_degree)`` for vertices with at least one outgoing edge row."""
    return graph.edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def degrees(graph: Graph) -> DataFrame:
    """``(id, degree)``: in- plus out-degree; a self-loop adds two."""
    ends = graph.edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def in_out_degrees(graph: Graph) -> DataFrame:
    """``(id, in_degree, out_degree)`` for vertices with any edge, in one aggregation.

    Each edge row emits ``(src, 0, 1)`` and ``(dst, 1, 0)``; one shuffle on the id then
    yields both counts, instead of two aggregations and a join.
    """
    sides = graph.edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
    )).alias("s")).select("s.*")
    return sides.groupBy("id").agg(F.sum("i").cast("bigint").alias("in_degree"),
                                   F.sum("o").cast("bigint").alias("out_degree"))


def with_degrees(graph: Graph) -> Graph:
    """Attach ``in_degree`` and ``out_degree`` to every vertex, 0 where there are none."""
    from .joins import outer_join_vertices

    zero = F.lit(0).cast("bigint")
    return outer_join_vertices(graph, in_out_degrees(graph), unique=True,
                               in_degree=F.coalesce(F.col("in_degree"), zero),
                               out_degree=F.coalesce(F.col("out_degree"), zero))


def max_degree(graph: Graph) -> DataFrame:
    """``(kind, id, degree)`` for 'out', 'in' and 'total': the top vertex, ties to the smallest id.

    Each kind is one aggregation over the per-vertex degrees (``max`` of a ``(degree, -id)``
    pair), so only one row per kind ever reaches the driver.  No rows without edges.
    """
    d = in_out_degrees(graph).withColumn("total", F.col("in_degree") + F.col("out_degree"))
    best = d.agg(*[F.max(F.struct(F.col(c).alias("degree"), (-F.col("id")).alias("neg_id"))).alias(k)
                   for k, c in (("out", "out_degree"), ("in", "in_degree"), ("total", "total"))])
    rows = best.select(F.explode(F.array(
        *[F.struct(F.lit(k).alias("kind"), (-F.col(k).getField("neg_id")).alias("id"),
                   F.col(k).getField("degree").alias("degree")) for k in ("out", "in", "total")]
    )).alias("r")).select("r.*")
    return rows.where(F.col("id").isNotNull())


def aggregate_messages(graph: Graph, message: Column, merge, to: str = "dst",
                       vertex_columns: list[str] | None = None, name: str = "msg",
                       keep_nulls: bool = False, ends: tuple[str, ...] = ("src", "dst")) -> DataFrame:
    """Send ``message`` along every edge to its ``to`` end and merge per recipient.

    ``message`` may use ``src_*``, ``dst_*`` and edge columns.  ``merge`` is an aggregate
    function taking the message column (``F.sum``, ``F.max``, ...), or a dict of result name
    to such functions for several merges at once.  A null message sends nothing unless
    ``keep_nulls`` is set (then merges such as a row count see every edge).  Only the vertex
    attributes named in ``vertex_columns`` are joined to the edges, and only those of the
    ``ends`` that the message uses.  Vertices that receive
    nothing have no row.  Merges run as partial aggregates, so a vertex receiving a large
    share of all messages is pre-reduced on every map task.
    """
    from .structure import triplets

    t = triplets(graph, vertex_columns or [], ends=ends)
    msgs = t.select(F.col(to).alias("id"), message.alias(name))
    if not keep_nulls:
        msgs = msgs.where(F.col(name).isNotNull())
    merges = merge if isinstance(merge, dict) else {name: merge}
    return msgs.groupBy("id").agg(*[fn(F.col(name)).alias(out) for out, fn in merges.items()])


def oldest_follower(graph: Graph, age_col: str = "age", name_col: str = "name") -> DataFrame:
    """Per followed vertex, the follower with the greatest age (null ages lowest), ties to the
    smallest id: ``(id, follower_id, follower_age, follower_name)``.

    The follower's age and name are joined to each edge once, then a ``max`` over the
    ``(age, -follower_id)`` pair runs as a partial aggregate, so a celebrity with millions of
    followers is reduced on the map side.
    """
    v = graph.vertices.select(F.col("id").alias("src"), F.col(age_col).alias("_age"),
                              F.col(name_col).alias("_name"))
    e = graph.edges.select("src", "dst").join(v, "src", "left")
    key = F.struct(F.col("_age").isNotNull().alias("has_age"), F.col("_age").alias("age"),
                   (-F.col("src")).alias("neg_id"), F.col("_name").alias("name"))
    best = e.groupBy(F.col("dst").alias("id")).agg(F.max(key).alias("b"))
    return best.select("id", (-F.col("b.neg_id")).alias("follower_id"), F.col("b.age").alias("follower_age"),
                       F.col("b.name").alias("follower_name"))

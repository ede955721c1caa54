"""Filters, attribute maps, sub-graphs and triplets.

These are narrow operations plus, for triplets and sub-graphs, equi-joins on the vertex id.
Predicates and mappers are Spark Columns, so Catalyst can push them into the Parquet scan
and keep them in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..graph import Graph


def filter_vertices(graph: Graph, predicate: Column) -> DataFrame:
    """Vertex rows that satisfy ``predicate`` (a null result fails)."""
    return graph.vertices.where(predicate)


def filter_edges(graph: Graph, predicate: Column) -> DataFrame:
    """Edge rows that satisfy ``predicate``; repeated rows stay repeated."""
    return graph.edges.where(predicate)


def map_vertices(graph: Graph, **columns: Column) -> Graph:
    """Replace or add vertex attributes; ids and edges stay as they are."""
    return graph.with_vertices(graph.vertices.withColumns(columns))


def map_edges(graph: Graph, **columns: Column) -> Graph:
    """Replace or add edge attributes; endpoints stay as they are."""
    return graph.with_edges(graph.edges.withColumns(columns))


def subgraph(graph: Graph, vertex_predicate: Column | None = None,
             edge_predicate: Column | None = None) -> Graph:
    """Keep the vertices that pass ``vertex_predicate`` and the edges whose both ends survive.

    Surviving vertices without edges stay.  The edge side is reduced with two semi-joins on
    the surviving ids, so no vertex attribute is carried along with the edges.
    """
    vertices = graph.vertices if vertex_predicate is None else graph.vertices.where(vertex_predicate)
    edges = graph.edges if edge_predicate is None else graph.edges.where(edge_predicate)
    if vertex_predicate is not None:
        kept = vertices.select("id")
        edges = (edges.join(kept.withColumnRenamed("id", "src"), "src", "left_semi")
                 .join(kept.withColumnRenamed("id", "dst"), "dst", "left_semi"))
        edges = edges.select(*graph.edges.columns)
    return Graph(vertices, edges)


def triplets(graph: Graph, vertex_columns: list[str] | None = None,
             edge_columns: list[str] | None = None, ends: tuple[str, ...] = ("src", "dst")) -> DataFrame:
    """One row per edge with both endpoints' attributes, as ``src_<attr>`` and ``dst_<attr>``.

    With one of the ``ends`` only that endpoint is joined.  Only the requested vertex attributes are joined, so the scan reads no other column.  The
    edge table is the streamed side of both left joins; a celebrity id that dominates ``dst``
    is split by adaptive execution's skew-join handling rather than landing in one task.
    """
    vcols = vertex_columns if vertex_columns is not None else [c for c in graph.vertices.columns if c != "id"]
    ecols = edge_columns if edge_columns is not None else [c for c in graph.edges.columns if c not in ("src", "dst")]
    v = graph.vertices.select("id", *vcols)
    e = graph.edges.select("src", "dst", *ecols)
    for end in ends:
        e = e.join(v.select(F.col("id").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in vcols]), end, "left")
    return e.select("src", "dst", *ecols, *[f"{end}_{c}" for end in ends for c in vcols])


def filter_triplets(graph: Graph, predicate: Column, vertex_columns: list[str] | None = None,
                    edge_columns: list[str] | None = None) -> DataFrame:
    """Triplets that satisfy ``predicate``, which may use ``src_*``, ``dst_*`` and edge columns.

    A predicate on edge columns only is applied before the joins by Catalyst's pushdown.
    """
    return triplets(graph, vertex_columns, edge_columns).where(predicate)

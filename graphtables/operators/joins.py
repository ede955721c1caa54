"""Joins of per-vertex tables onto the vertex table.

All are equi-joins on the vertex id.  The vertex table is the preserved side, so the result
has exactly one row per vertex; a right-hand table with repeated ids is first collapsed to
its smallest row per id (partial aggregation, then one shuffle on id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..graph import Graph, collapse_vertices

MATCHED = "_matched"


def _collapsed(table: DataFrame, key: str, unique: bool = False) -> DataFrame:
    if unique:
        t = table.withColumnRenamed(key, "id") if key != "id" else table
    else:
        t = collapse_vertices(table, key)
    return t.withColumn(MATCHED, F.lit(True))


def outer_join_vertices(graph: Graph, table: DataFrame, key: str = "id", unique: bool = False,
                        **columns: Column) -> Graph:
    """Join ``table`` onto every vertex and compute new attributes.

    Each expression in ``columns`` sees the vertex attributes, the table's columns (null when
    unmatched) and the boolean column ``_matched``, so a matched null is told apart from a
    missing row.  Ids of ``table`` that are not vertices are ignored.  ``unique`` declares
    that ``table`` already has one row per id (an aggregate's output), which skips the
    collapsing step.
    """
    right = _collapsed(table, key, unique)
    joined = graph.vertices.join(right, "id", "left").withColumn(MATCHED, F.coalesce(F.col(MATCHED), F.lit(False)))
    keep = [c for c in graph.vertices.columns] + [c for c in columns if c not in graph.vertices.columns]
    # Evaluate every expression on the joined row, then keep the vertex columns and results.
    out = joined.select(*[columns[c].alias(c) if c in columns else F.col(c) for c in keep])
    return graph.with_vertices(out)


def join_vertices(graph: Graph, table: DataFrame, key: str = "id", **columns: Column) -> Graph:
    """Update matched vertices only; unmatched ones keep their attributes unchanged."""
    right = _collapsed(table, key)
    joined = graph.vertices.join(right, "id", "left")
    matched = F.coalesce(F.col(MATCHED), F.lit(False))
    updates = {name: F.when(matched, expr).otherwise(F.col(name)) if name in graph.vertices.columns else expr
               for name, expr in columns.items()}
    out = joined.withColumns(updates)
    return graph.with_vertices(out.select(*graph.vertices.columns))


def left_join_vertices(vertices: DataFrame, table: DataFrame, key: str = "id", **columns: Column) -> DataFrame:
    """Left-join a per-vertex table onto a vertex table and compute result columns.

    As :func:`outer_join_vertices`, but returns only ``id`` and the computed columns.
    """
    right = _collapsed(table, key)
    joined = vertices.join(right, "id", "left").withColumn(MATCHED, F.coalesce(F.col(MATCHED), F.lit(False)))
    return joined.select("id", *[expr.alias(name) for name, expr in columns.items()])


def join_names(ranks: DataFrame, names: DataFrame, key: str = "id") -> DataFrame:
    """Inner join of a per-vertex result to a name table; repeated names multiply rows."""
    n = names.withColumnRenamed(key, "id") if key != "id" else names
    return ranks.join(n, "id", "inner")

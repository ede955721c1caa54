"""Part-sequence graphs derived from order lines.

Part ``a`` points to part ``b`` when, within one order, ``b`` sits on the line right after
``a``.  The edge weight is the quantity of the later line, truncated to BIGINT.  Line numbers
are not unique within an order in every data set, so the edges come from a self-join on
``(l_orderkey, l_linenumber + 1)`` (repeated line numbers multiply edges) rather than from a
``lead()`` window, whose pick among repeated line numbers would not be deterministic.

Both sides of the self-join are hash-partitioned on the order key, which is spread evenly,
so the join is a plain sort-merge join with no hot key.  A line without a part key links no
parts, so pairs with a null part are not edges (as everywhere in the graph, a vertex id is
never null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..graph import Graph
from ..session import keep


def part_vertices(part: DataFrame) -> DataFrame:
    """``(id, name, size)`` from the part table (size stands in for age)."""
    return part.select(F.col("p_partkey").cast("bigint").alias("id"), F.col("p_name").alias("name"),
                       F.col("p_size").cast("int").alias("size"))


def part_sequence_edges(lineitem: DataFrame) -> DataFrame:
    """Dense edges ``(src, dst, weight)``: self-loops, cycles and repeats included."""
    li = lineitem.select("l_orderkey", "l_linenumber", "l_partkey", "l_quantity")
    a = li.select(F.col("l_orderkey").alias("o"), (F.col("l_linenumber") + 1).alias("n"),
                  F.col("l_partkey").cast("bigint").alias("src"))
    b = li.select(F.col("l_orderkey").alias("o"), F.col("l_linenumber").alias("n"),
                  F.col("l_partkey").cast("bigint").alias("dst"),
                  F.col("l_quantity").cast("bigint").alias("weight"))
    return a.join(b, ["o", "n"], "inner").select("src", "dst", "weight")


def sparse_edges(dense: DataFrame, max_weight: int = 5) -> DataFrame:
    """Dense edges with weight at most ``max_weight``."""
    return dense.where(F.col("weight") <= max_weight)


def acyclic_edges(dense: DataFrame, parts: DataFrame) -> DataFrame:
    """Dense edges that climb size bands: ``floor(size/10)`` of src below that of dst.

    The band strictly increases along every edge, so the result is acyclic.
    """
    band = parts.select("id", F.floor(F.col("size") / 10).alias("band"))
    a = band.select(F.col("id").alias("src"), F.col("band").alias("src_band"))
    b = band.select(F.col("id").alias("dst"), F.col("band").alias("dst_band"))
    return (dense.join(a, "src", "inner").join(b, "dst", "inner")
            .where(F.col("src_band") < F.col("dst_band")).select("src", "dst", "weight"))


def part_graph(part: DataFrame, lineitem: DataFrame, kind: str = "dense") -> Graph:
    """The part-sequence graph of the given kind: ``dense``, ``sparse`` or ``dag``.

    Vertices are every part plus any endpoint missing from the part table.  The edges are written
    once, since a job reads them several times and order lines are costly to join.
    """
    parts = part_vertices(part)
    dense = part_sequence_edges(lineitem)
    if kind == "dense":
        edges = dense
    elif kind == "sparse":
        edges = sparse_edges(dense)
    elif kind == "dag":
        edges = acyclic_edges(dense, parts)
    else:
        raise ValueError(f"unknown part graph kind {kind!r}")
    return Graph.from_tables(parts, keep(edges, "part-sequence"))

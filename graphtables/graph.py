"""The property graph: a pair of DataFrames.

``vertices`` has one row per vertex, keyed by a non-null BIGINT ``id`` plus any attribute
columns.  ``edges`` is a bag of rows ``(src, dst, <attrs>)``: repeated rows, parallel edges and
self-loops are all kept, because degrees and ranks count them.

Nothing here collects data to the driver; every method returns new lazy DataFrames that
Catalyst plans as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collapse_vertices(table: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per non-null id, keeping the smallest attribute tuple.

    Attributes compare field by field in column order, nulls first and strings by code point,
    so the choice does not depend on file order or partitioning.  Rows with a null id are
    rejected.  The aggregate runs partially on every map task before the shuffle on id.
    """
    attrs = [c for c in table.columns if c != id_col]
    rows = table.where(F.col(id_col).isNotNull())
    if not attrs:
        return rows.select(F.col(id_col).alias("id")).distinct()
    best = rows.groupBy(F.col(id_col).alias("id")).agg(F.min(F.struct(*attrs)).alias("_a"))
    return best.select("id", *[F.col("_a").getField(c).alias(c) for c in attrs])


def endpoint_ids(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct ids that occur at either end of an edge (map-side de-duplicated)."""
    return edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias("id")).distinct()


def vertices_with_endpoints(vertex_table: DataFrame, edges: DataFrame, id_col: str = "id",
                            src: str = "src", dst: str = "dst") -> DataFrame:
    """Collapse ``vertex_table`` and add every edge endpoint it lacks, with null attributes.

    Both inputs are aggregated on the id, so the full outer join that unites them reuses
    those hash partitionings and adds no shuffle of its own.
    """
    attrs = collapse_vertices(vertex_table, id_col)
    ends = endpoint_ids(edges, src, dst).withColumnRenamed("id", "_eid")
    joined = attrs.join(ends, attrs["id"] == ends["_eid"], "full_outer")
    cols = [c for c in attrs.columns if c != "id"]
    return joined.select(F.coalesce(attrs["id"], ends["_eid"]).alias("id"), *[attrs[c] for c in cols])


@dataclass(frozen=True)
class Graph:
    """An immutable directed multigraph held as two DataFrames."""

    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def from_tables(cls, vertex_table: DataFrame, edge_table: DataFrame, id_col: str = "id",
                    src: str = "src", dst: str = "dst", trusted: bool = False) -> "Graph":
        """Build a graph from a vertex table and an edge table.

        Unless ``trusted`` is set, duplicate vertex ids collapse to the smallest attribute
        tuple, rows with null ids are rejected, and endpoints missing from the vertex table
        become vertices with null attributes.  Edges are never de-duplicated.
        """
        edges = edge_table
        if src != "src" or dst != "dst":
            edges = edges.withColumnRenamed(src, "src").withColumnRenamed(dst, "dst")
        edges = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        if trusted:
            vertices = vertex_table.withColumnRenamed(id_col, "id") if id_col != "id" else vertex_table
        else:
            vertices = vertices_with_endpoints(vertex_table, edges, id_col)
        return cls(vertices, edges)

    @classmethod
    def from_edges(cls, edge_table: DataFrame, src: str = "src", dst: str = "dst") -> "Graph":
        """A graph whose vertices are exactly the edge endpoints, with no attributes."""
        edges = edge_table
        if src != "src" or dst != "dst":
            edges = edges.withColumnRenamed(src, "src").withColumnRenamed(dst, "dst")
        return cls(endpoint_ids(edges), edges)

    def with_vertices(self, vertices: DataFrame) -> "Graph":
        return Graph(vertices, self.edges)

    def with_edges(self, edges: DataFrame) -> "Graph":
        return Graph(self.vertices, edges)

    def persist(self, storage_level=None) -> "Graph":
        """Cache both tables (recomputed from their sources if an executor is lost)."""
        from pyspark import StorageLevel

        level = storage_level or StorageLevel.MEMORY_AND_DISK
        return Graph(self.vertices.persist(level), self.edges.persist(level))

    def unpersist(self) -> None:
        self.vertices.unpersist()
        self.edges.unpersist()

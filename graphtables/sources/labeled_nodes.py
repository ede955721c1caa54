"""Labelled node exports of a property-graph store.

A node table has an id, a ``labels`` array and property columns.  A labelled scan keeps the
nodes that carry one label (exact, case-sensitive) and returns the chosen properties; a
property the table lacks comes back as a null column.  It is a filter and a projection, so
Catalyst pushes the column choice into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType


def scan_labeled_nodes(nodes: DataFrame, label: str, properties: list[str],
                       property_types: dict[str, DataType] | None = None,
                       labels_col: str = "labels") -> DataFrame:
    """One row per node whose labels contain ``label``, with the chosen property columns.

    Rows are not de-duplicated; a label listed twice on one node still yields one row.
    """
    types = property_types or {}
    has = F.coalesce(F.array_contains(F.col(labels_col), F.lit(label)), F.lit(False))
    cols = []
    for p in properties:
        if p in nodes.columns:
            c = F.col(p)
            if p in types:
                c = c.cast(types[p])
            cols.append(c.alias(p))
        else:
            cols.append(F.lit(None).cast(types.get(p, StringType())).alias(p))
    return nodes.where(has).select(*cols)


def nodes_from_tables(parts: list[tuple[DataFrame, str, dict[str, str]]]) -> DataFrame:
    """Build one node table from several entity tables.

    Each part is ``(table, label, {property: column})``; the parts are united by property
    name, and a property a part lacks is null for its rows.
    """
    frames = []
    for table, label, mapping in parts:
        frames.append(table.select(F.array(F.lit(label)).alias("labels"),
                                   *[F.col(c).alias(p) for p, c in mapping.items()]))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out

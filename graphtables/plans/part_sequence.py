"""Jobs over the part-sequence graphs derived from order lines.

See :mod:`graphtables.sources.part_sequence` for how the ``dense``, ``sparse`` and ``dag``
graphs are built.  Part size stands in for age in the follower report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..graph import Graph
from ..operators import degrees as deg
from ..operators.pagerank import pagerank
from ..operators.paths import longest_paths, shortest_path_to, shortest_paths
from ..sources.part_sequence import part_graph
from ..sources.tables import read_table
from .follow_graph import follower_report_of
from .paths import distances_by_vertex_program

SOURCE_PART = 2
TARGET_PART = 5


# Edges of the sparse part-sequence graph: consecutive lines of one order, weight at most 5;
# a line without a part key links no parts.
SPARSE_EDGES_CTE = """sparse AS (
    SELECT a.l_partkey AS src, b.l_partkey AS dst, CAST(trunc(b.l_quantity) AS BIGINT) AS weight
    FROM lineitem a JOIN lineitem b ON a.l_orderkey = b.l_orderkey AND b.l_linenumber = a.l_linenumber + 1
    WHERE CAST(trunc(b.l_quantity) AS BIGINT) <= 5 AND a.l_partkey IS NOT NULL AND b.l_partkey IS NOT NULL)"""

PART_SEQUENCE_DEGREES_SQL = f"""WITH {SPARSE_EDGES_CTE}
SELECT id, sum(i) AS in_degree, sum(o) AS out_degree, sum(i) + sum(o) AS total FROM (
    SELECT src AS id, 0 AS i, 1 AS o FROM sparse UNION ALL SELECT dst, 1, 0 FROM sparse) GROUP BY id"""

PART_SEQUENCE_FOLLOWER_REPORT_SQL = f"""WITH {SPARSE_EDGES_CTE},
v AS (SELECT p_partkey AS id, p_name AS name, p_size AS size FROM part
      UNION ALL SELECT DISTINCT x.id, NULL, NULL FROM (SELECT src AS id FROM sparse UNION SELECT dst FROM sparse) x
      WHERE x.id NOT IN (SELECT p_partkey FROM part)),
best AS (SELECT * FROM (SELECT e.dst AS id, e.src AS fid, f.name AS fname,
         row_number() OVER (PARTITION BY e.dst ORDER BY f.size DESC NULLS LAST, e.src) AS rn
         FROM sparse e LEFT JOIN v f ON f.id = e.src) WHERE rn = 1)
SELECT v.id, v.name, v.size,
       (SELECT count(*) FROM sparse e WHERE e.dst = v.id) AS in_degree,
       (SELECT count(*) FROM sparse e WHERE e.src = v.id) AS out_degree,
       b.fid AS oldest_follower_id,
       CASE WHEN b.fid IS NULL THEN coalesce(v.name, '') || ' does not have any followers.'
            ELSE coalesce(b.fname, '') || ' is the oldest follower of ' || coalesce(v.name, '') || '.' END AS report
FROM v LEFT JOIN best b ON b.id = v.id"""


def load_part_graph(spark: SparkSession, data_dir: str, kind: str) -> Graph:
    part = read_table(spark, data_dir, "part", ["p_partkey", "p_name", "p_size"])
    lineitem = read_table(spark, data_dir, "lineitem", ["l_orderkey", "l_linenumber", "l_partkey", "l_quantity"])
    return part_graph(part, lineitem, kind)


def part_sequence_follower_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degrees, the largest-size follower and a report sentence per part (sparse graph)."""
    report = follower_report_of(load_part_graph(spark, data_dir, "sparse"), age_col="size")
    return report.select("id", "name", "size", "in_degree", "out_degree", "oldest_follower_id", "report")


def part_sequence_pagerank(spark: SparkSession, data_dir: str, tol: float = 0.001,
                           state_dir: str | None = None) -> DataFrame:
    """Ranks of the parts of the sparse graph."""
    ranks = pagerank(load_part_graph(spark, data_dir, "sparse"), tol, state_dir=state_dir)
    return ranks.withColumn("rank", F.round("rank", 6))


def part_sequence_shortest_routes(spark: SparkSession, data_dir: str, source: int = SOURCE_PART,
                                  state_dir: str | None = None) -> DataFrame:
    """Least-weight routes from ``source`` to every part of the dense graph."""
    return shortest_paths(load_part_graph(spark, data_dir, "dense"), source, "weight", True, state_dir)


def part_sequence_route_to_target(spark: SparkSession, data_dir: str, source: int = SOURCE_PART,
                                  target: int = TARGET_PART, state_dir: str | None = None) -> DataFrame:
    """Least-weight route from ``source`` to ``target`` in the dense graph."""
    return shortest_path_to(load_part_graph(spark, data_dir, "dense"), source, target, "weight", state_dir)


def part_sequence_longest_paths(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Costliest and deepest paths ending at each part of the acyclic graph."""
    return longest_paths(load_part_graph(spark, data_dir, "dag"), "weight", state_dir)


def part_sequence_distances_only(spark: SparkSession, data_dir: str, source: int = SOURCE_PART,
                                 state_dir: str | None = None) -> DataFrame:
    """Distances only from ``source`` over the acyclic graph, by the vertex-program loop."""
    return distances_by_vertex_program(load_part_graph(spark, data_dir, "dag"), source, "weight", None, state_dir)


def part_sequence_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-, out- and total degree of every part with an edge in the sparse graph."""
    d = deg.in_out_degrees(load_part_graph(spark, data_dir, "sparse"))
    return d.select("id", "in_degree", "out_degree", (F.col("in_degree") + F.col("out_degree")).alias("total"))

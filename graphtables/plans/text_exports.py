"""Jobs over the edge-list and ``id,name`` text exports (held as tables of raw lines).

The registered jobs run in drop mode: malformed lines are left out of the parsed tables and
listed by the quarantine jobs.  Called with ``mode="fail"`` the parsers raise on the first
malformed line instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..graph import Graph
from ..operators.joins import join_vertices, join_names
from ..operators.pagerank import pagerank
from ..session import new_state_dir
from ..sources import text_lists as tl
from ..sources.tables import LINE_COLUMNS, read_table
from .follow_graph import VERTICES_CTE, follow_graph

# The statements below give the results of the parsing jobs in plain SQL over tables named
# edge_lines, name_lines, people and follows; the tests compare the jobs with them.

EDGE_LIST_QUARANTINE_SQL = """WITH t AS (SELECT file_name, line_no, line,
    regexp_replace(line, '^[ \\t]+|[ \\t]+$', '', 'g') AS l FROM edge_lines),
p AS (SELECT *, regexp_split_to_array(l, '[ \\t]+') AS f FROM t WHERE l <> '' AND NOT starts_with(l, '#'))
SELECT file_name, line_no, line, CASE WHEN len(f) < 2 THEN 'fields' ELSE 'number' END AS reason FROM p
WHERE len(f) < 2 OR TRY_CAST(f[1] AS BIGINT) IS NULL OR TRY_CAST(f[2] AS BIGINT) IS NULL
   OR NOT regexp_matches(f[1], '^[+-]?[0-9]+$') OR NOT regexp_matches(f[2], '^[+-]?[0-9]+$')"""

PARSE_EDGE_LIST_SQL = """WITH t AS (SELECT file_name, line_no, regexp_replace(line, '^[ \\t]+|[ \\t]+$', '', 'g') AS l
    FROM edge_lines),
p AS (SELECT *, regexp_split_to_array(l, '[ \\t]+') AS f FROM t WHERE l <> '' AND NOT starts_with(l, '#'))
SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst, 1 AS attr FROM p
WHERE len(f) >= 2 AND regexp_matches(f[1], '^[+-]?[0-9]+$') AND regexp_matches(f[2], '^[+-]?[0-9]+$')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL"""

PARSE_NAME_LIST_SQL = """WITH t AS (SELECT file_name, line_no, regexp_replace(line, '^[ \\t]+|[ \\t]+$', '', 'g') AS l
    FROM name_lines),
p AS (SELECT *, string_split(l, ',') AS f FROM t WHERE l <> ''),
q AS (SELECT *, regexp_replace(f[1], '^[ \\t]+|[ \\t]+$', '', 'g') AS idt FROM p)
SELECT file_name, line_no, CAST(idt AS BIGINT) AS id, f[2] AS name FROM q
WHERE len(f) >= 2 AND f[2] <> '' AND regexp_matches(idt, '^[+-]?[0-9]+$') AND TRY_CAST(idt AS BIGINT) IS NOT NULL"""

# Name lines that parse: trimmed line, fields split on ',', a BIGINT id and a non-empty name.
GOOD_NAMES_CTE = """t AS (SELECT file_name, line_no, line, regexp_replace(line, '^[ \\t]+|[ \\t]+$', '', 'g') AS l
    FROM name_lines),
p AS (SELECT *, string_split(l, ',') AS f FROM t WHERE l <> ''),
q AS (SELECT *, regexp_replace(f[1], '^[ \\t]+|[ \\t]+$', '', 'g') AS idt FROM p),
good AS (SELECT file_name, line_no, CAST(idt AS BIGINT) AS id, f[2] AS name FROM q
    WHERE len(f) >= 2 AND f[2] <> '' AND regexp_matches(idt, '^[+-]?[0-9]+$') AND TRY_CAST(idt AS BIGINT) IS NOT NULL)"""

NAME_LIST_QUARANTINE_SQL = """WITH t AS (SELECT file_name, line_no, line,
    regexp_replace(line, '^[ \\t]+|[ \\t]+$', '', 'g') AS l FROM name_lines),
p AS (SELECT *, string_split(l, ',') AS f FROM t WHERE l <> ''),
q AS (SELECT *, regexp_replace(f[1], '^[ \\t]+|[ \\t]+$', '', 'g') AS idt FROM p)
SELECT file_name, line_no, line, CASE WHEN len(f) < 2 THEN 'fields'
    WHEN NOT regexp_matches(idt, '^[+-]?[0-9]+$') OR TRY_CAST(idt AS BIGINT) IS NULL THEN 'number'
    ELSE 'name' END AS reason FROM q
WHERE len(f) < 2 OR NOT regexp_matches(idt, '^[+-]?[0-9]+$') OR TRY_CAST(idt AS BIGINT) IS NULL OR f[2] = ''"""

RENAME_USERS_FROM_NAME_LIST_SQL = f"""WITH {GOOD_NAMES_CTE}, {VERTICES_CTE}
SELECT v.id, coalesce(n.listed, v.name) AS name, v.age FROM vertices v
LEFT JOIN (SELECT id, min(name) AS listed FROM good GROUP BY id) n ON n.id = v.id"""


def edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "edge_lines", LINE_COLUMNS)


def name_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "name_lines", LINE_COLUMNS)


def parse_edge_list(spark: SparkSession, data_dir: str, mode: str = tl.DROP) -> DataFrame:
    """Edges ``(file_name, line_no, src, dst, attr)`` from the edge-list exports."""
    return tl.parse_edge_list(edge_lines(spark, data_dir), mode)


def edge_list_vertices(spark: SparkSession, data_dir: str, mode: str = tl.DROP) -> DataFrame:
    """The vertex set of the edge-list exports, attribute 1."""
    return tl.vertices_of_edge_list(parse_edge_list(spark, data_dir, mode))


def parse_name_list(spark: SparkSession, data_dir: str, mode: str = tl.DROP) -> DataFrame:
    """Names ``(file_name, line_no, id, name)`` from the name-list exports."""
    return tl.parse_name_list(name_lines(spark, data_dir), mode)


def edge_list_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed edge-list line with its location and reason."""
    return tl.edge_list_quarantine(edge_lines(spark, data_dir))


def name_list_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed name-list line with its location and reason."""
    return tl.name_list_quarantine(name_lines(spark, data_dir))


NAME_LIST_CONFLICTS_SQL = """WITH t AS (SELECT regexp_replace(line, '^[ \\t]+|[ \\t]+$', '', 'g') AS l FROM name_lines),
p AS (SELECT string_split(l, ',') AS f FROM t WHERE l <> ''),
g AS (SELECT TRY_CAST(regexp_replace(f[1], '^[ \\t]+|[ \\t]+$', '', 'g') AS BIGINT) AS id, f[2] AS name FROM p
      WHERE len(f) >= 2 AND f[2] <> '' AND regexp_matches(regexp_replace(f[1], '^[ \\t]+|[ \\t]+$', '', 'g'), '^[+-]?[0-9]+$'))
SELECT id, count(*) AS lines, list_sort(list(DISTINCT name)) AS names FROM g WHERE id IS NOT NULL
GROUP BY id HAVING count(DISTINCT name) > 1"""


def name_list_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids listed with more than one distinct name: line count and the sorted names.

    The distinct names of an id are gathered after a de-duplication keyed by ``(id, name)``,
    so the per-id lists only hold distinct names.
    """
    names = parse_name_list(spark, data_dir)
    per_name = names.groupBy("id", "name").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_name.groupBy("id").agg(F.sum("n").cast("bigint").alias("lines"),
                                        F.count(F.lit(1)).alias("distinct_names"),
                                        F.sort_array(F.collect_list("name")).alias("names"))
    return per_id.where(F.col("distinct_names") > 1).select("id", "lines", "names")


def rename_users_from_name_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices of the follow graph renamed from the name lists (smallest listed name wins)."""
    g = follow_graph(spark, data_dir, ["name", "age"])
    names = parse_name_list(spark, data_dir).groupBy("id").agg(F.min("name").alias("listed"))
    return join_vertices(g, names, name=F.col("listed")).vertices.select("id", "name", "age")


def named_ranks_from_text_exports(spark: SparkSession, data_dir: str, tol: float = 0.001,
                                  mode: str = tl.DROP, state_dir: str | None = None) -> DataFrame:
    """Rank the edge-list graph and join each rank to every name line of the vertex."""
    edges = parse_edge_list(spark, data_dir, mode).select("src", "dst", "attr")
    ranks = pagerank(Graph.from_edges(edges), tol, state_dir=state_dir).withColumn("rank", F.round("rank", 6))
    names = parse_name_list(spark, data_dir, mode).select("id", "name")
    return join_names(ranks, names).select("id", "name", "rank")


LOAD_TEXT_EXPORTS_SQL = f"""WITH e AS (SELECT file_name, line_no FROM ({PARSE_EDGE_LIST_SQL})),
eq AS (SELECT file_name, line_no FROM ({EDGE_LIST_QUARANTINE_SQL})),
n AS (SELECT file_name, line_no FROM ({PARSE_NAME_LIST_SQL})),
nq AS (SELECT file_name, line_no FROM ({NAME_LIST_QUARANTINE_SQL})),
l AS (SELECT 'edges' AS source, l.file_name, e.line_no IS NOT NULL AS loaded, eq.line_no IS NOT NULL AS malformed
      FROM edge_lines l LEFT JOIN e USING (file_name, line_no) LEFT JOIN eq USING (file_name, line_no)
      UNION ALL
      SELECT 'names', l.file_name, n.line_no IS NOT NULL, nq.line_no IS NOT NULL
      FROM name_lines l LEFT JOIN n USING (file_name, line_no) LEFT JOIN nq USING (file_name, line_no))
SELECT source, file_name, count(*) AS lines, count(*) FILTER (WHERE loaded) AS loaded,
       count(*) FILTER (WHERE NOT loaded AND NOT malformed) AS skipped, count(*) FILTER (WHERE malformed) AS malformed
FROM l GROUP BY source, file_name"""


def load_text_exports(spark: SparkSession, data_dir: str, table_dir: str | None = None, mode: str = tl.DROP) -> DataFrame:
    """Load all text exports into tables below ``table_dir`` and report on every file.

    By default the tables go to a fresh folder below the checkpoint folder.
    """
    table_dir = table_dir or new_state_dir(spark, "text-exports")
    return tl.load_text_exports(edge_lines(spark, data_dir), name_lines(spark, data_dir), table_dir, mode).read("report")

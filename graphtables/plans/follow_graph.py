"""Jobs over the follow graph: user profiles (vertices) and follow edges.

Every job takes a Spark session and the folder that holds the service's tables, and returns
a lazy DataFrame.  The vertex table has one row per distinct id among ``people.user_id``,
``follows.src`` and ``follows.dst``; a user id repeated in ``people`` keeps its smallest
profile ``(name, age, sex, city, joined_at)`` (nulls first, strings by code point), and an id
seen only in ``follows`` gets null attributes.  Edges are all ``follows`` rows, repeats and
self-loops kept.

The SQL constants beside the jobs state the same results in plain SQL over tables named
``people`` and ``follows``; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import text_or_empty
from ..graph import Graph
from ..operators import degrees as deg
from ..operators import structure as st
from ..sources.tables import FOLLOWS_COLUMNS, PEOPLE_COLUMNS, read_table


def load_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people", PEOPLE_COLUMNS)


def load_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "follows", FOLLOWS_COLUMNS)


def follow_graph(spark: SparkSession, data_dir: str, vertex_columns: list[str] | None = None) -> Graph:
    """The follow graph.  ``vertex_columns`` limits the profile attributes carried along.

    Duplicate profiles are collapsed by the full attribute tuple whatever columns are kept,
    so a narrower graph still takes its values from the same profile row.
    """
    people = load_people(spark, data_dir).withColumnRenamed("user_id", "id")
    graph = Graph.from_tables(people, load_follows(spark, data_dir))
    if vertex_columns is not None:
        graph = graph.with_vertices(graph.vertices.select("id", *vertex_columns))
    return graph


def follow_edges_only(spark: SparkSession, data_dir: str) -> Graph:
    """The follow graph when only the edges matter (no profile scan)."""
    return Graph.from_edges(load_follows(spark, data_dir))


# --- scans -------------------------------------------------------------------------------

VERTICES_CTE = """
vertex_attrs AS (
    SELECT user_id AS id, name, age, sex, city, joined_at FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY name NULLS FIRST, age NULLS FIRST,
               sex NULLS FIRST, city NULLS FIRST, joined_at NULLS FIRST) AS rn
        FROM people WHERE user_id IS NOT NULL) WHERE rn = 1),
vertex_ids AS (
    SELECT user_id AS id FROM people WHERE user_id IS NOT NULL
    UNION SELECT src FROM follows UNION SELECT dst FROM follows),
vertices AS (
    SELECT i.id, a.name, a.age, a.sex, a.city, a.joined_at
    FROM vertex_ids i LEFT JOIN vertex_attrs a ON a.id = i.id)
"""

GRAPH_VERTICES_SQL = f"WITH {VERTICES_CTE} SELECT * FROM vertices"


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vertex table of the follow graph, one row per user id."""
    return follow_graph(spark, data_dir).vertices


GRAPH_EDGES_SQL = "SELECT src, dst, weight, followed_at FROM follows"


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edge table exactly as given."""
    return follow_edges_only(spark, data_dir).edges


# --- filters and maps -------------------------------------------------------------------

USERS_OVER_30_SQL = f"WITH {VERTICES_CTE} SELECT id, name, age FROM vertices WHERE age > 30"


def users_over_30(spark: SparkSession, data_dir: str, min_age_exclusive: int = 30) -> DataFrame:
    """Vertices whose age is greater than the bound (null ages fail)."""
    g = follow_graph(spark, data_dir, ["name", "age"])
    return st.filter_vertices(g, F.col("age") > min_age_exclusive)


STRONG_FOLLOWS_SQL = "SELECT src, dst, weight, followed_at FROM follows WHERE weight > 5"


def strong_follows(spark: SparkSession, data_dir: str, min_weight_exclusive: int = 5) -> DataFrame:
    """Follow rows whose weight is above the bound (pushed into the Parquet scan)."""
    return st.filter_edges(follow_edges_only(spark, data_dir), F.col("weight") > min_weight_exclusive)


STRONG_FOLLOW_SENTENCES_SQL = f"""WITH {VERTICES_CTE}
SELECT f.src, f.dst, f.weight, coalesce(a.name, '') || ' likes ' || coalesce(b.name, '') AS sentence
FROM follows f LEFT JOIN vertices a ON a.id = f.src LEFT JOIN vertices b ON b.id = f.dst
WHERE f.weight > 5"""


def strong_follow_sentences(spark: SparkSession, data_dir: str, min_weight_exclusive: int = 5) -> DataFrame:
    """'<src name> likes <dst name>' for each strong follow row."""
    g = follow_graph(spark, data_dir, ["name"])
    t = st.filter_triplets(g, F.col("weight") > min_weight_exclusive, ["name"], ["weight"])
    return t.select("src", "dst", "weight",
                    F.concat(text_or_empty("src_name"), F.lit(" likes "), text_or_empty("dst_name")).alias("sentence"))


AGES_IN_TEN_YEARS_SQL = f"WITH {VERTICES_CTE} SELECT id, name, age + 10 AS age_in_ten_years FROM vertices"


def ages_in_ten_years(spark: SparkSession, data_dir: str, years: int = 10) -> DataFrame:
    """Every vertex with its age moved forward; a null age stays null."""
    g = st.map_vertices(follow_graph(spark, data_dir, ["name", "age"]), age_in_ten_years=F.col("age") + years)
    return g.vertices.select("id", "name", "age_in_ten_years")


DOUBLED_FOLLOW_WEIGHTS_SQL = "SELECT src, dst, weight * 2 AS weight, followed_at FROM follows"


def doubled_follow_weights(spark: SparkSession, data_dir: str, factor: int = 2) -> DataFrame:
    """Every follow row with its weight multiplied; endpoints unchanged."""
    g = st.map_edges(follow_edges_only(spark, data_dir), weight=F.col("weight") * factor)
    return g.edges.select("src", "dst", "weight", "followed_at")


ADULT_FOLLOW_SUBGRAPH_SQL = f"""WITH {VERTICES_CTE}
SELECT f.src, f.dst, f.weight, f.followed_at FROM follows f
WHERE f.src IN (SELECT id FROM vertices WHERE age >= 30) AND f.dst IN (SELECT id FROM vertices WHERE age >= 30)"""


def adult_subgraph(spark: SparkSession, data_dir: str, min_age: int = 30) -> Graph:
    """Users aged ``min_age`` or more and the follow rows between them."""
    return st.subgraph(follow_graph(spark, data_dir, ["name", "age"]), F.col("age") >= min_age)


ADULT_SUBGRAPH_VERTICES_SQL = f"WITH {VERTICES_CTE} SELECT id, name, age FROM vertices WHERE age >= 30"


def adult_subgraph_vertices(spark: SparkSession, data_dir: str, min_age: int = 30) -> DataFrame:
    """Vertex rows of the adult sub-graph, isolated survivors included."""
    return adult_subgraph(spark, data_dir, min_age).vertices.select("id", "name", "age")


def adult_follow_subgraph(spark: SparkSession, data_dir: str, min_age: int = 30) -> DataFrame:
    """Edge rows of the adult sub-graph (its vertex table is ``adult_subgraph(...).vertices``)."""
    return adult_subgraph(spark, data_dir, min_age).edges


FOLLOW_TRIPLETS_SQL = f"""WITH {VERTICES_CTE}
SELECT f.src, f.dst, f.weight, a.name AS src_name, a.age AS src_age, b.name AS dst_name, b.age AS dst_age
FROM follows f LEFT JOIN vertices a ON a.id = f.src LEFT JOIN vertices b ON b.id = f.dst"""


def follow_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every follow row with the name and age of both endpoints."""
    g = follow_graph(spark, data_dir, ["name", "age"])
    t = st.triplets(g, ["name", "age"], ["weight"])
    return t.select("src", "dst", "weight", "src_name", "src_age", "dst_name", "dst_age")


# --- degrees and neighbourhood aggregates -----------------------------------------------

IN_DEGREES_SQL = "SELECT dst AS id, count(*) AS in_degree FROM follows GROUP BY dst"
OUT_DEGREES_SQL = "SELECT src AS id, count(*) AS out_degree FROM follows GROUP BY src"
TOTAL_DEGREES_SQL = """SELECT id, count(*) AS degree FROM (
    SELECT src AS id FROM follows UNION ALL SELECT dst FROM follows) GROUP BY id"""


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return deg.in_degrees(follow_edges_only(spark, data_dir))


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return deg.out_degrees(follow_edges_only(spark, data_dir))


def total_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return deg.degrees(follow_edges_only(spark, data_dir))


USERS_WITH_DEGREES_SQL = f"""WITH {VERTICES_CTE}
SELECT v.id, v.name, v.age, coalesce(i.n, 0) AS in_degree, coalesce(o.n, 0) AS out_degree
FROM vertices v
LEFT JOIN (SELECT dst AS id, count(*) AS n FROM follows GROUP BY dst) i ON i.id = v.id
LEFT JOIN (SELECT src AS id, count(*) AS n FROM follows GROUP BY src) o ON o.id = v.id"""


def users_with_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex with in- and out-degree, 0 where it has none."""
    g = deg.with_degrees(follow_graph(spark, data_dir, ["name", "age"]))
    return g.vertices.select("id", "name", "age", "in_degree", "out_degree")


MAX_DEGREE_USERS_SQL = """WITH d AS (
    SELECT id, sum(i) AS in_degree, sum(o) AS out_degree, sum(i) + sum(o) AS total FROM (
        SELECT src AS id, 0 AS i, 1 AS o FROM follows UNION ALL SELECT dst, 1, 0 FROM follows) GROUP BY id)
SELECT * FROM (SELECT 'out' AS kind, id, out_degree AS degree FROM d ORDER BY out_degree DESC, id LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'in', id, in_degree FROM d ORDER BY in_degree DESC, id LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'total', id, total FROM d ORDER BY total DESC, id LIMIT 1)"""


def max_degree_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top vertex by out-, in- and total degree, ties to the smallest id."""
    return deg.max_degree(follow_edges_only(spark, data_dir))


MEAN_FOLLOWER_AGE_SQL = f"""WITH {VERTICES_CTE}
SELECT f.dst AS id, count(*) AS edges, avg(v.age) AS mean_age
FROM follows f LEFT JOIN vertices v ON v.id = f.src GROUP BY f.dst"""


def mean_follower_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per followed user: incoming edge rows and the mean age sent along them."""
    g = follow_graph(spark, data_dir, ["age"])
    return deg.aggregate_messages(g, F.col("src_age"), {"edges": lambda m: F.count(F.lit(1)), "mean_age": F.avg},
                                  vertex_columns=["age"], keep_nulls=True, ends=("src",))


INCOMING_WEIGHT_TOTALS_SQL = """SELECT dst AS id, count(*) AS edges, sum(weight) AS total_weight,
    max(weight) AS max_weight FROM follows GROUP BY dst"""


def incoming_weight_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per followed user: incoming rows, the sum and the maximum of their weights."""
    e = load_follows(spark, data_dir)
    return e.groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("edges"), F.sum("weight").cast("bigint").alias("total_weight"),
        F.max("weight").alias("max_weight"))


FOLLOWER_REPORT_SQL = f"""WITH {VERTICES_CTE},
ranked AS (
    SELECT f.dst AS id, f.src AS fid, v.age AS fage, v.name AS fname,
           row_number() OVER (PARTITION BY f.dst ORDER BY v.age DESC NULLS LAST, f.src) AS rn
    FROM follows f LEFT JOIN vertices v ON v.id = f.src),
best AS (SELECT id, fid, fage, fname FROM ranked WHERE rn = 1)
SELECT v.id, v.name, v.age,
       coalesce((SELECT count(*) FROM follows f WHERE f.dst = v.id), 0) AS in_degree,
       coalesce((SELECT count(*) FROM follows f WHERE f.src = v.id), 0) AS out_degree,
       b.fid AS oldest_follower_id, b.fage AS oldest_follower_age,
       CASE WHEN b.fid IS NULL THEN coalesce(v.name, '') || ' does not have any followers.'
            ELSE coalesce(b.fname, '') || ' is the oldest follower of ' || coalesce(v.name, '') || '.' END AS report
FROM vertices v LEFT JOIN best b ON b.id = v.id"""


def follower_report_of(graph: Graph, age_col: str = "age") -> DataFrame:
    """Degrees, oldest follower and one report sentence per vertex of any graph.

    The vertex table needs ``name`` and ``age_col``.  Degrees and the oldest follower are
    separate aggregations keyed by vertex id; both are left-joined to the vertex table, which
    keeps every vertex, matched or not.
    """
    g = deg.with_degrees(graph)
    old = deg.oldest_follower(graph, age_col=age_col)
    v = g.vertices.join(old, "id", "left")
    report = F.when(F.col("follower_id").isNull(),
                    F.concat(text_or_empty("name"), F.lit(" does not have any followers.")))
    report = report.otherwise(F.concat(text_or_empty("follower_name"), F.lit(" is the oldest follower of "),
                                       text_or_empty("name"), F.lit(".")))
    return v.select("id", "name", age_col, "in_degree", "out_degree",
                    F.col("follower_id").alias("oldest_follower_id"),
                    F.col("follower_age").alias(f"oldest_follower_{age_col}"), report.alias("report"))


def follower_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every user: degrees, the oldest follower and a report sentence."""
    return follower_report_of(follow_graph(spark, data_dir, ["name", "age"]))


ORPHAN_FOLLOW_ENDPOINTS_SQL = """SELECT id, sum(s) AS as_src, sum(d) AS as_dst FROM (
    SELECT src AS id, 1 AS s, 0 AS d FROM follows UNION ALL SELECT dst, 0, 1 FROM follows)
WHERE id NOT IN (SELECT user_id FROM people WHERE user_id IS NOT NULL) GROUP BY id"""


def orphan_follow_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids used by follow rows but absent from the profiles, with their counts per role.

    The per-id counts are aggregated first; the anti-join against the profile ids then
    touches one row per endpoint rather than one per edge.
    """
    g = follow_edges_only(spark, data_dir)
    counts = deg.in_out_degrees(g)
    people = load_people(spark, data_dir).select(F.col("user_id").alias("id"))
    orphans = counts.join(people, "id", "left_anti")
    return orphans.select("id", F.col("out_degree").alias("as_src"), F.col("in_degree").alias("as_dst"))


IN_DEGREE_DISTRIBUTION_SQL = f"""WITH {VERTICES_CTE},
d AS (SELECT v.id, (SELECT count(*) FROM follows f WHERE f.dst = v.id) AS in_degree FROM vertices v)
SELECT in_degree, count(*) AS users FROM d GROUP BY in_degree"""


def in_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vertices have each in-degree, zero included."""
    people = load_people(spark, data_dir).select(F.col("user_id").alias("id")).where(F.col("id").isNotNull())
    e = load_follows(spark, data_dir).select("src", "dst")
    # Every vertex contributes one row: profiles and sources with 0, each edge row 1 to dst.
    contributions = (people.select("id", F.lit(0).alias("c"))
                     .unionByName(e.select(F.col("src").alias("id"), F.lit(0).alias("c")))
                     .unionByName(e.select(F.col("dst").alias("id"), F.lit(1).alias("c"))))
    per_vertex = contributions.groupBy("id").agg(F.sum("c").cast("bigint").alias("in_degree"))
    return per_vertex.groupBy("in_degree").agg(F.count(F.lit(1)).alias("users"))


FOLLOWER_SEGMENTS_OF_USER_SQL = f"""WITH {VERTICES_CTE},
target AS (SELECT dst AS t FROM follows GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 1),
fol AS (SELECT DISTINCT src AS id FROM follows, target WHERE dst = t AND src <> t)
SELECT lower(trim(v.sex)) AS sex,
       CASE WHEN v.age BETWEEN 0 AND 119 THEN CAST(10 * floor(v.age / 10) AS INTEGER) END AS age_band,
       count(*) AS followers
FROM fol JOIN vertices v ON v.id = fol.id GROUP BY 1, 2"""


def follower_segments_of(graph: Graph, target: int) -> DataFrame:
    """Distinct followers of ``target`` (itself excluded) by normalised sex and age decade."""
    fol = graph.edges.where((F.col("dst") == F.lit(target)) & (F.col("src") != F.lit(target))).select(
        F.col("src").alias("id")).distinct()
    v = fol.join(graph.vertices.select("id", "sex", "age"), "id", "left")
    band = F.when(F.col("age").between(0, 119), (F.floor(F.col("age") / 10) * 10).cast("int"))
    return v.groupBy(F.lower(F.trim("sex")).alias("sex"), band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("followers"))


def most_followed_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row DataFrame with the id of greatest in-degree (ties to the smallest id)."""
    return deg.max_degree(follow_edges_only(spark, data_dir)).where(F.col("kind") == "in").select("id")


def follower_segments_of_user(spark: SparkSession, data_dir: str, target: int | None = None) -> DataFrame:
    """Followers of one user by sex and age decade; by default the most-followed user."""
    if target is None:
        target = most_followed_user(spark, data_dir).first()["id"]
    return follower_segments_of(follow_graph(spark, data_dir, ["sex", "age"]), target)

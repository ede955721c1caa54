"""Rank reports over the follow graph.

Ranks follow the delta rule of :mod:`graphtables.operators.pagerank` (edge weights ignored,
repeated rows and self-loops counted) and are reported to six decimal places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import degrees as deg
from ..operators import structure as st
from ..operators.pagerank import pagerank
from ..operators.ranking import top_k_per_group, with_position
from .follow_graph import follow_graph, load_people

DIGITS = 6


def _by_rank() -> list[Column]:
    """Highest rank first, then smallest id.  Ranks that differ only by the order in which floating
    point sums were taken, in the last digits, are equal."""
    return [F.round("rank", 12).desc(), F.asc("id")]


def _rounded(ranks: DataFrame) -> DataFrame:
    return ranks.withColumn("rank", F.round("rank", DIGITS))


def follow_ranks(spark: SparkSession, data_dir: str, tol: float, state_dir: str | None = None) -> DataFrame:
    """``(id, rank)`` for every vertex of the follow graph."""
    g = follow_graph(spark, data_dir, [])
    return pagerank(g, tol, state_dir=state_dir)


def named_ranks_from_tables(spark: SparkSession, data_dir: str, tol: float = 0.001,
                            state_dir: str | None = None) -> DataFrame:
    """Ranks inner-joined to every profile row of the user (repeats multiply rows)."""
    ranks = _rounded(follow_ranks(spark, data_dir, tol, state_dir))
    people = load_people(spark, data_dir).select(F.col("user_id").alias("id"), "name")
    return ranks.join(people, "id", "inner").select("id", "name", "rank")


def ranked_users_with_degrees(spark: SparkSession, data_dir: str, tol: float = 0.0001,
                              state_dir: str | None = None) -> DataFrame:
    """Every vertex by descending rank with its position, in- and out-degree."""
    g = follow_graph(spark, data_dir, [])
    ranks = pagerank(g, tol, state_dir=state_dir)
    d = deg.in_out_degrees(g)
    table = ranks.join(d, "id", "left").select(
        "id", "rank", F.coalesce("in_degree", F.lit(0).cast("bigint")).alias("in_degree"),
        F.coalesce("out_degree", F.lit(0).cast("bigint")).alias("out_degree"))
    positioned = with_position(table, _by_rank())
    return _rounded(positioned).select("position", "id", "rank", "in_degree", "out_degree")


def top_k_ranked_users(spark: SparkSession, data_dir: str, k: int = 20, tol: float = 0.0001,
                       state_dir: str | None = None) -> DataFrame:
    """The ``k`` highest-ranked users with their names (a per-task top-k, then one merge)."""
    g = follow_graph(spark, data_dir, ["name"])
    ranks = pagerank(g, tol, state_dir=state_dir)
    top = ranks.orderBy(*_by_rank()).limit(k)
    named = top.join(g.vertices.select("id", "name"), "id", "left")
    return _rounded(with_position(named, _by_rank())).select("position", "id", "name", "rank")


def top_ranked_users_per_city(spark: SparkSession, data_dir: str, k: int = 3, tol: float = 0.001,
                              state_dir: str | None = None) -> DataFrame:
    """The ``k`` highest-ranked users of each home city (null city left out)."""
    g = follow_graph(spark, data_dir, ["city"])
    ranks = pagerank(g, tol, state_dir=state_dir)
    with_city = ranks.join(g.vertices.select("id", "city"), "id")
    top = top_k_per_group(with_city, "city", _by_rank(), k)
    return _rounded(top).select("city", "position", "id", "rank")


def pagerank_adult_subgraph(spark: SparkSession, data_dir: str, min_age: int = 30, tol: float = 0.001,
                            state_dir: str | None = None) -> DataFrame:
    """Ranks within the sub-graph of users aged ``min_age`` or more."""
    g = st.subgraph(follow_graph(spark, data_dir, ["age"]), F.col("age") >= min_age)
    return _rounded(pagerank(g, tol, state_dir=state_dir))


def pagerank_strong_follows(spark: SparkSession, data_dir: str, min_weight_exclusive: int = 5,
                            tol: float = 0.001, state_dir: str | None = None) -> DataFrame:
    """Ranks of all users over the follow rows with weight above the bound."""
    g = follow_graph(spark, data_dir, [])
    g = st.subgraph(g, edge_predicate=F.col("weight") > min_weight_exclusive)
    return _rounded(pagerank(g, tol, state_dir=state_dir))

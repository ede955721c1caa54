"""Neighbourhood and sketch jobs over the follow edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import neighbourhood as nb
from ..operators import sketches as sk
from .follow_graph import follow_edges_only

MUTUAL_FOLLOW_PAIRS_SQL = """SELECT a.src AS user_a, a.dst AS user_b, a.n AS a_to_b, b.n AS b_to_a
FROM (SELECT src, dst, count(*) AS n FROM follows GROUP BY src, dst) a
JOIN (SELECT src, dst, count(*) AS n FROM follows GROUP BY src, dst) b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst"""


def mutual_follow_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of users following each other, with the edge rows in each direction."""
    return nb.mutual_pairs(follow_edges_only(spark, data_dir))


TWO_HOP_FOLLOWER_COUNTS_SQL = """WITH l AS (SELECT DISTINCT src, dst FROM follows)
SELECT b.dst AS id, count(DISTINCT a.src) AS second_degree_followers
FROM l a JOIN l b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY b.dst"""


def two_hop_follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the distinct users who follow one of its followers."""
    return nb.two_hop_follower_counts(follow_edges_only(spark, data_dir))


FRIEND_OF_FRIEND_SUGGESTIONS_SQL = """WITH l AS (SELECT DISTINCT src, dst FROM follows WHERE src <> dst),
s AS (SELECT a.src AS user_id, b.dst AS candidate, count(*) AS score
      FROM l a JOIN l b ON a.dst = b.src WHERE b.dst <> a.src GROUP BY 1, 2),
f AS (SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.src = s.user_id AND l.dst = s.candidate)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, candidate) AS position FROM f)
SELECT user_id, position, candidate, score FROM r WHERE position <= 5"""


def friend_of_friend_suggestions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Up to ``k`` accounts per user, followed by the accounts they follow, not yet followed."""
    return nb.friend_of_friend_suggestions(follow_edges_only(spark, data_dir), k)


def approx_distinct_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct followers per followed user (HLL sketches)."""
    return sk.approx_distinct_followers(follow_edges_only(spark, data_dir))


def approx_second_degree_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct followers-of-followers per user (unioned HLL sketches)."""
    return sk.approx_second_degree_followers(follow_edges_only(spark, data_dir))


def approx_in_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and upper quantiles of in-degree."""
    return sk.in_degree_quantiles(follow_edges_only(spark, data_dir))


def heavy_hitter_followed_users(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Users receiving at least ``min_share`` of all follow rows."""
    return sk.heavy_hitters(follow_edges_only(spark, data_dir), min_share)


def follow_edge_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A Bernoulli sample of about ``fraction`` of the follow rows, repeatable by ``seed``."""
    return sk.edge_sample(follow_edges_only(spark, data_dir), fraction, seed)

"""Jobs over the invitation graph: inviter to invitee, acyclic.

Vertices are the profile ids plus every invite endpoint; edges are all invite rows, repeats
kept.  Each job raises :class:`graphtables.operators.paths.CycleError` if the invitation
edges contain a cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import normalise_action, utc_date
from ..graph import Graph
from ..operators.paths import descendant_counts, longest_paths
from ..operators.ranking import with_position
from ..sources.tables import INVITES_COLUMNS, read_table


def load_invites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invites", ["inviter_id", "invitee_id", "reward_points"]).select(
        F.col("inviter_id").alias("src"), F.col("invitee_id").alias("dst"), F.col("reward_points").alias("weight"))


def invite_graph(spark: SparkSession, data_dir: str) -> Graph:
    people = read_table(spark, data_dir, "people", ["user_id"]).select(F.col("user_id").alias("id"))
    return Graph.from_tables(people, load_invites(spark, data_dir))


def invite_chain_longest_paths(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per user: the costliest chain ending there (edge cost 1 + reward points) with its first
    inviter, and the deepest chain with its first inviter."""
    return longest_paths(invite_graph(spark, data_dir), "weight", state_dir)


def invite_depth_histogram(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """How many users sit at each depth (the longest chain of invites ending at them)."""
    lp = longest_paths(invite_graph(spark, data_dir), None, state_dir)
    return lp.groupBy("hops").agg(F.count(F.lit(1)).alias("users"))


def longest_invite_chains_top_k(spark: SparkSession, data_dir: str, k: int = 10,
                                state_dir: str | None = None) -> DataFrame:
    """The ``k`` users ending the costliest chains, ties to the smallest id."""
    lp = longest_paths(invite_graph(spark, data_dir), "weight", state_dir)
    top = lp.orderBy(F.desc("distance"), F.asc("id")).limit(k)
    return with_position(top, [F.desc("distance"), F.asc("id")]).select("position", "id", "distance", "origin")


def invite_descendant_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per inviter: distinct users reachable through invitation chains and the deepest chain."""
    return descendant_counts(load_invites(spark, data_dir), state_dir)


INVITE_CHANNEL_SUMMARY_SQL = """WITH d AS (SELECT DISTINCT inviter_id, invitee_id, reward_points, channel, invited_at FROM invites)
SELECT coalesce(lower(trim(channel)), 'unknown') AS channel, count(*) AS invites,
       count(DISTINCT inviter_id) AS inviters, count(DISTINCT invitee_id) AS invitees,
       sum(reward_points) AS reward_points
FROM d GROUP BY 1"""


def invite_channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per invitation channel (trimmed, lower-cased; a missing channel as 'unknown'): invites,
    distinct inviters and invitees, and reward points paid.  Exact repeated rows of the export
    count once.

    The distinct counts run over ``(channel, user)`` pairs de-duplicated first, so a channel
    that carries most invites is counted by partial aggregates on every task.
    """
    rows = read_table(spark, data_dir, "invites", ["inviter_id", "invitee_id", "reward_points", "channel",
                                                   "invited_at"]).distinct()
    ch = F.coalesce(F.lower(F.trim("channel")), F.lit("unknown")).alias("channel")
    totals = rows.groupBy(ch).agg(F.count(F.lit(1)).alias("invites"),
                                  F.sum("reward_points").cast("bigint").alias("reward_points"))
    inviters = rows.select(ch, "inviter_id").distinct().groupBy("channel").agg(F.count(F.lit(1)).alias("inviters"))
    invitees = rows.select(ch, "invitee_id").distinct().groupBy("channel").agg(F.count(F.lit(1)).alias("invitees"))
    return totals.join(inviters, "channel").join(invitees, "channel").select(
        "channel", "invites", "inviters", "invitees", "reward_points")


INVITE_REWARDS_BY_MONTH_SQL = """WITH d AS (SELECT DISTINCT inviter_id, invitee_id, reward_points, channel, invited_at FROM invites)
SELECT CAST(date_trunc('month', invited_at) AS DATE) AS month, lower(trim(channel)) AS channel, count(*) AS invites,
       sum(reward_points) AS reward_points
FROM d GROUP BY 1, 2"""


def invite_rewards_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invites and reward points for each month (UTC) and channel; exact repeated rows count once."""
    rows = read_table(spark, data_dir, "invites", INVITES_COLUMNS).distinct()
    return rows.groupBy(F.trunc(utc_date("invited_at"), "month").alias("month"), F.lower(F.trim("channel")).alias("channel")).agg(
        F.count("*").alias("invites"), F.sum("reward_points").alias("reward_points"))


SIGNUP_INVITE_ATTRIBUTION_SQL = """WITH u AS (SELECT user_id AS id, min(joined_at) AS joined_at FROM people
    WHERE joined_at IS NOT NULL GROUP BY user_id),
i AS (SELECT id, joined_at, inviter_id, lower(trim(channel)) AS channel, reward_points, invited_at,
             row_number() OVER (PARTITION BY id ORDER BY invited_at DESC, inviter_id NULLS FIRST, lower(trim(channel)) NULLS FIRST,
                                reward_points NULLS FIRST) AS rn
      FROM u JOIN invites ON invitee_id = id AND invited_at <= joined_at)
SELECT id, joined_at, inviter_id, channel, reward_points, invited_at,
       (SELECT min(event_time) FROM follow_events e
        WHERE e.src = i.id AND lower(trim(action)) = 'follow' AND event_time >= joined_at) AS first_follow_at
FROM i WHERE rn = 1"""


def signup_invite_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last invitation before each user's sign-up, and when the user first followed someone after it."""
    people = read_table(spark, data_dir, "people", ["user_id", "joined_at"])
    signups = people.where("joined_at is not null").groupBy(F.col("user_id").alias("id")).agg(F.min("joined_at").alias("joined_at"))
    invites = read_table(spark, data_dir, "invites", INVITES_COLUMNS).withColumnRenamed("invitee_id", "id")
    # The smallest of these structs is the latest invitation; a null sorts before every value.
    candidate = F.struct((-F.unix_micros("invited_at")).alias("latest"), "inviter_id", F.lower(F.trim("channel")).alias("channel"),
                         "reward_points", "invited_at")
    credited = (invites.join(signups, "id").where("invited_at <= joined_at").groupBy("id", "joined_at")
                .agg(F.min(candidate).alias("i")).select("id", "joined_at", "i.inviter_id", "i.channel", "i.reward_points", "i.invited_at"))
    follows = (read_table(spark, data_dir, "follow_events", ["src", "action", "event_time"])
               .where(normalise_action("action") == "follow").select(F.col("src").alias("id"), "event_time"))
    first = (follows.join(signups, "id").where("event_time >= joined_at").groupBy("id")
             .agg(F.min("event_time").alias("first_follow_at")))
    return credited.join(first, "id", "left")

"""Streaming jobs over the follow feed, each run until the feed is drained.

Each job gets a fresh folder below the checkpoint folder unless ``job_dir`` names the folder
of an earlier run to continue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import table_path
from ..streaming import follow_feed as feed
from .neighbourhood import heavy_hitter_followed_users


def _take_in(spark: SparkSession, data_dir: str, job_dir: str | None) -> str:
    return feed.take_in(spark, table_path(data_dir, "follow_events"), job_dir)


def stream_follow_state(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Current follow edges maintained from the streamed feed."""
    return feed.follow_state(spark, _take_in(spark, data_dir, job_dir))


def stream_follower_counts(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Follower counts per user from the streamed feed."""
    return feed.follower_counts(spark, _take_in(spark, data_dir, job_dir))


def stream_hourly_follow_activity(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Follow and unfollow events per hour of event time, late arrivals included."""
    return feed.hourly_activity(spark, _take_in(spark, data_dir, job_dir))


def stream_celebrity_follower_alerts(spark: SparkSession, data_dir: str, watched: DataFrame | None = None,
                                     job_dir: str | None = None) -> DataFrame:
    """New followers of the watched accounts (default: every account receiving at least one
    percent of all follow rows, at most a hundred ids)."""
    if watched is None:
        watched = heavy_hitter_followed_users(spark, data_dir).withColumnRenamed("id", "dst")
    return feed.follower_alerts(spark, _take_in(spark, data_dir, job_dir), watched)


VALID_EVENTS_CTE = """valid AS (
    SELECT event_id, src, dst, lower(trim(action)) AS action, weight, event_time, ingest_time FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_time, event_time, src, dst,
                                     lower(trim(action)), weight NULLS FIRST) AS rn FROM follow_events
        WHERE lower(trim(action)) IN ('follow', 'unfollow') AND event_time IS NOT NULL) WHERE rn = 1),
decided AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY src, dst ORDER BY event_time DESC, event_id DESC) AS rn
                   FROM valid) WHERE rn = 1)"""

STREAM_FOLLOW_STATE_SQL = f"""WITH {VALID_EVENTS_CTE}
SELECT src, dst, weight, event_time AS followed_at FROM decided WHERE action = 'follow'"""

STREAM_FOLLOWER_COUNTS_SQL = f"""WITH {VALID_EVENTS_CTE}
SELECT dst AS id, count(*) FILTER (WHERE action = 'follow') AS followers FROM decided GROUP BY dst"""

STREAM_HOURLY_FOLLOW_ACTIVITY_SQL = f"""WITH {VALID_EVENTS_CTE}
SELECT date_trunc('hour', event_time) AS window_start, action, count(DISTINCT event_id) AS events,
       count(DISTINCT src) AS users FROM valid GROUP BY 1, 2"""

STREAM_CELEBRITY_FOLLOWER_ALERTS_SQL = f"""WITH {VALID_EVENTS_CTE},
watched AS (SELECT dst FROM follows GROUP BY dst HAVING count(*) >= 0.01 * (SELECT count(*) FROM follows))
SELECT event_id, src, dst, event_time, ingest_time FROM valid
WHERE action = 'follow' AND dst IN (SELECT dst FROM watched)"""

"""Structured Streaming intake of the follow/unfollow feed, and the reports that read from it.

The stream appends every valid delivery to the ``accepted`` table of a job folder and every
invalid one to ``quarantine``.  Both file sinks commit a batch exactly once, so a job that is run
again with the same folder goes on where it stopped, without losing or repeating a delivery.

Which delivery of an event counts (the earliest by ingest time) and which event decides a pair (the
newest by event time) is settled when a report reads the accepted deliveries, with the same
functions as the batch jobs.  Nothing depends on the order in which files or rows arrive or on how
late they are, and the stream has no state that could grow or expire.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import utc_hour
from ..session import new_state_dir
from ..sources.follow_events import deciding_events, first_deliveries, follow_edges, invalid_events, valid_rows

FEED_SCHEMA = ("event_id bigint, src bigint, dst bigint, action string, weight int, "
               "event_time timestamp, ingest_time timestamp")


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed table at ``path``, one Parquet file or a folder of them, as a stream."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, the path may name a single file as well as a folder.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def take_in(spark: SparkSession, feed_path: str, job_dir: str | None = None,
            max_files_per_trigger: int | None = None) -> str:
    """Take in what the feed holds by now and return the job folder.

    A scheduled job runs this again and again with the same ``job_dir``.
    """
    base = (job_dir or new_state_dir(spark, "follow-feed")).rstrip("/")
    feed = read_feed(spark, feed_path, max_files_per_trigger)
    queries = [
        rows.writeStream.format("parquet").option("path", f"{base}/{name}")
        .option("checkpointLocation", f"{base}/checkpoint-{name}").trigger(availableNow=True).start()
        for name, rows in (("accepted", valid_rows(feed)), ("quarantine", invalid_events(feed)))
    ]
    for query in queries:
        query.awaitTermination()
    return base


def accepted_events(spark: SparkSession, job_dir: str) -> DataFrame:
    """Every valid event once, by its earliest delivery."""
    try:
        deliveries = spark.read.schema(FEED_SCHEMA).parquet(f"{job_dir}/accepted")
    except AnalysisException:  # nothing has been taken in yet
        deliveries = spark.createDataFrame([], FEED_SCHEMA)
    return first_deliveries(deliveries)


def follow_state(spark: SparkSession, job_dir: str) -> DataFrame:
    """``(src, dst, weight, followed_at)``: pairs whose newest event is a follow."""
    return follow_edges(deciding_events(accepted_events(spark, job_dir)))


def follower_counts(spark: SparkSession, job_dir: str) -> DataFrame:
    """``(id, followers)`` for every user whom a valid event names as followed or unfollowed."""
    return deciding_events(accepted_events(spark, job_dir)).groupBy(F.col("dst").alias("id")).agg(
        F.count_if(F.col("action") == "follow").alias("followers"))


def hourly_activity(spark: SparkSession, job_dir: str) -> DataFrame:
    """``(window_start, action, events, users)`` per UTC hour of event time."""
    per_user = accepted_events(spark, job_dir).groupBy(
        utc_hour("event_time").alias("window_start"), "action", "src").agg(F.count("*").alias("n"))
    return per_user.groupBy("window_start", "action").agg(F.sum("n").alias("events"), F.count("*").alias("users"))


def follower_alerts(spark: SparkSession, job_dir: str, watched: DataFrame) -> DataFrame:
    """One row per follow of an account in ``watched (dst)``."""
    follows = accepted_events(spark, job_dir).where(F.col("action") == "follow")
    return follows.join(watched.select("dst").distinct(), "dst", "left_semi").select(
        "event_id", "src", "dst", "event_time", "ingest_time")

"""Stopped jobs pick up where they left off: iterative rounds and streaming checkpoints."""

import os
import tempfile
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from graphtables.operators.pagerank import pagerank
from graphtables.operators.paths import shortest_paths
from graphtables.plans.follow_graph import follow_graph
from graphtables.plans.streams import (STREAM_CELEBRITY_FOLLOWER_ALERTS_SQL, STREAM_FOLLOW_STATE_SQL,
                                       STREAM_FOLLOWER_COUNTS_SQL, STREAM_HOURLY_FOLLOW_ACTIVITY_SQL)
from graphtables.streaming import follow_feed as ff

from .compare import assert_same


def _fresh(spark):
    return os.path.join(spark.sparkContext.getCheckpointDir(), f"run-{uuid.uuid4().hex[:12]}")


def test_pagerank_resumes_after_a_stop(spark, small_dir):
    g = follow_graph(spark, small_dir, [])
    state = _fresh(spark)
    with pytest.raises(RuntimeError):
        pagerank(g, 0.0001, state_dir=state, max_rounds=3)
    resumed = {r.id: r.rank for r in pagerank(g, 0.0001, state_dir=state).collect()}
    fresh = {r.id: r.rank for r in pagerank(g, 0.0001).collect()}
    assert resumed.keys() == fresh.keys()
    assert all(abs(resumed[k] - fresh[k]) < 1e-12 for k in fresh)


def test_routes_resume_after_a_stop(spark, small_dir):
    g = follow_graph(spark, small_dir, [])
    source = g.edges.agg(F.min("src")).first()[0]
    state = _fresh(spark)
    with pytest.raises(RuntimeError):
        shortest_paths(g, source, state_dir=state, max_rounds=2).collect()
    resumed = sorted(shortest_paths(g, source, state_dir=state).collect())
    assert resumed == sorted(shortest_paths(g, source).collect())


def test_state_folder_rejects_other_parameters(spark, small_dir):
    g = follow_graph(spark, small_dir, [])
    state = _fresh(spark)
    pagerank(g, 0.001, state_dir=state)
    with pytest.raises(ValueError):
        pagerank(g, 0.01, state_dir=state)


@pytest.fixture(scope="module")
def feed_parts(spark, small_dir):
    """The feed split into four files in ingest order, in a scratch folder of this test."""
    folder = tempfile.mkdtemp(prefix="feed-parts-")
    feed = spark.read.parquet(os.path.join(small_dir, "follow_events.parquet"))
    # A global window is fine for this small test table.
    ordered = feed.withColumn("_part", F.ntile(4).over(Window.orderBy("ingest_time", "event_id")))
    paths = []
    for i in range(1, 5):
        p = os.path.join(folder, f"part-{i}")
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _stage(parts, upto):
    """A feed folder holding the first ``upto`` parts (new folder per call)."""
    folder = tempfile.mkdtemp(prefix="feed-")
    for i, p in enumerate(parts[:upto]):
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(folder, f"{i:02d}-{name}"))
    return folder


def _grow(folder, parts, upto):
    for i, p in enumerate(parts[:upto]):
        for name in os.listdir(p):
            target = os.path.join(folder, f"{i:02d}-{name}")
            if name.endswith(".parquet") and not os.path.exists(target):
                os.link(os.path.join(p, name), target)


REPORTS = [
    (ff.follow_state, STREAM_FOLLOW_STATE_SQL),
    (ff.follower_counts, STREAM_FOLLOWER_COUNTS_SQL),
    (ff.hourly_activity, STREAM_HOURLY_FOLLOW_ACTIVITY_SQL),
]


def test_feed_restarts_without_loss_or_double_count(spark, small_dir, feed_parts):
    from graphtables.plans.neighbourhood import heavy_hitter_followed_users

    parts = feed_parts[::-1]  # the newest deliveries arrive first
    feed = _stage(parts, 2)
    job = _fresh(spark)
    ff.take_in(spark, feed, job, max_files_per_trigger=1)
    _grow(feed, parts, 4)
    ff.take_in(spark, feed, job, max_files_per_trigger=1)
    ff.take_in(spark, feed, job, max_files_per_trigger=1)
    for report, sql in REPORTS:
        assert_same(report(spark, job), small_dir, sql)
    watched = heavy_hitter_followed_users(spark, small_dir).withColumnRenamed("id", "dst")
    assert_same(ff.follower_alerts(spark, job, watched), small_dir, STREAM_CELEBRITY_FOLLOWER_ALERTS_SQL)


def test_feed_out_of_order_with_colliding_ids(spark, odd_dir):
    job = ff.take_in(spark, os.path.join(odd_dir, "follow_events.parquet"))
    for report, sql in REPORTS:
        assert_same(report(spark, job), odd_dir, sql)


def test_unfinished_rounds_are_written_anew(spark, small_dir):
    """A stop while a round's files were moved into place, and one between the first two tables."""
    from graphtables.operators.components import connected_components

    g = follow_graph(spark, small_dir, [])
    for run, table, stopped in ((lambda s: pagerank(g, 0.001, state_dir=s), None, 3), (lambda s: connected_components(g, state_dir=s), "drops", 0)):
        state = _fresh(spark)
        want = dict(run(state).collect())
        base = state.removeprefix("file:")
        for folder, _, files in os.walk(base):
            rounds = [int(part.removeprefix("round=")) for part in folder.split("/") if part.startswith("round=")]
            if rounds and rounds[0] >= stopped and (table is None or f"/{table}/" in folder) and "_SUCCESS" in files:
                os.remove(os.path.join(folder, "_SUCCESS"))
                data = sorted(f for f in files if f.endswith(".parquet"))
                os.remove(os.path.join(folder, data[0]))
        assert dict(run(state).collect()) == pytest.approx(want)


def test_loops_reuse_a_finished_state_folder(spark, small_dir):
    from graphtables.operators.components import connected_components
    from graphtables.operators.paths import descendant_counts, hop_distances, longest_paths
    from graphtables.plans.invites import invite_graph, load_invites

    g = follow_graph(spark, small_dir, [])
    source = g.edges.agg(F.min("src")).first()[0]
    inv = invite_graph(spark, small_dir)
    runs = [
        lambda s: hop_distances(g, source, state_dir=s),
        lambda s: connected_components(g, state_dir=s),
        lambda s: longest_paths(inv, "weight", state_dir=s),
        lambda s: descendant_counts(load_invites(spark, small_dir), state_dir=s),
    ]
    for run in runs:
        state = _fresh(spark)
        first = sorted(run(state).collect())
        assert sorted(run(state).collect()) == first

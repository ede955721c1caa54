"""Strong components, cores, triangles and similar accounts.  Small graphs are made up for the tests."""

import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from graphtables.graph import Graph
from graphtables.operators import cohesion, rounds
from graphtables.operators.components import connected_components, strongly_connected_components
from graphtables.operators.spread import SpreadEdges
from graphtables.plans import follow_graph

from . import brute_force as bf


def graph(spark, vertices, edges):
    return Graph(spark.createDataFrame([(v,) for v in vertices], "id bigint"),
                 spark.createDataFrame(edges, "src bigint, dst bigint"))


@pytest.fixture(scope="module")
def rings():
    """Rings of vertices, each with an edge to the next, and some stray vertices."""
    draw, edges, start = random.Random(3), [], 1
    for size in [2, 3]:
        ring = list(range(start, start + size))
        edges += list(zip(ring, ring[1:] + ring[:1])) + [(draw.choice(ring), start + size)]
        start += size
    return list(range(start + 3)), [*edges, (1, 1), edges[0], (0, start + 1)]


def test_strong_components_of_a_chain_of_rings(spark, rings):
    vertices, edges = rings
    want = bf.strong_components(vertices, edges)
    assert {r.id: r.component for r in strongly_connected_components(graph(spark, vertices, edges)).collect()} == want
    turned = graph(spark, vertices, [(d, s) for s, d in edges])
    assert {r.id: r.component for r in strongly_connected_components(turned).collect()} == want
    assert strongly_connected_components(graph(spark, [], [])).count() == 0


def test_strong_components_write_only_edges_left_open(spark, monkeypatch):
    # A large ring with repeated edges, which the first pass settles, and a small one behind it.
    edges = [(v, (v + 1) % 500) for v in range(500)] * 2 + [(0, v) for v in range(2, 500)] + [(v, 0) for v in range(1, 499)] + [(7, 600), (600, 601), (601, 602), (602, 600)]
    sizes, commit = {}, rounds.RoundStore.commit

    def watched(store, r, name, df):
        stats = commit(store, r, name, df)
        if name in ("edges", "inside"):
            sizes[name, r] = store.read(name, r).count()
        return stats

    monkeypatch.setattr(rounds.RoundStore, "commit", watched)
    got = {r.id: r.component for r in strongly_connected_components(graph(spark, [*range(500), 600, 601, 602], edges)).collect()}
    assert got == {v: 0 if v < 500 else 600 for v in got} and len(got) == 503
    assert max(sizes.values()) == 3


def test_core_numbers_go_on_after_a_stop(spark, rings, monkeypatch):
    vertices, edges = rings
    edges = edges + [(v, v + 2) for v in vertices[:-2]]
    state = os.path.join(spark.sparkContext.getCheckpointDir(), f"run-{uuid.uuid4().hex[:12]}")
    commit, written = rounds.RoundStore.commit, []

    def stop_at_second(store, r, name, df):
        if r == 2:
            raise InterruptedError
        written.append(r)
        return commit(store, r, name, df)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(rounds.RoundStore, "commit", stop_at_second)
        cohesion.core_numbers(graph(spark, vertices, edges), state)
    monkeypatch.setattr(rounds.RoundStore, "commit", lambda store, r, *rest: written.append(r) or commit(store, r, *rest))
    got = {r.id: r.core for r in cohesion.core_numbers(graph(spark, vertices, edges), state).collect()}
    assert got == bf.core_numbers(vertices, edges) and written.count(0) == written.count(1) == 1
    with pytest.raises(ValueError):
        cohesion.core_numbers(graph(spark, vertices, edges[1:]), state)


def test_core_numbers_leave_links_of_well_held_accounts_alone(spark, monkeypatch):
    # A chain that unravels link by link, every account of which also follows the hub of a firm group.
    firm = [(a, b) for a in range(6) for b in range(a)]
    edges = firm + [(v, v + 1) for v in range(10, 40)] + [(v, 0) for v in range(10, 41)]
    edges += [(v, v + 2) for v in range(10, 39)]
    asked, leaving = [], SpreadEdges.leaving

    def watched(spread, senders, *few):
        if "core" in senders.columns:
            asked.append({r.src for r in senders.collect()})
        return leaving(spread, senders, *few)

    monkeypatch.setattr(SpreadEdges, "leaving", watched)
    vertices = [*range(6), *range(10, 41)]
    got = {r.id: r.core for r in cohesion.core_numbers(graph(spark, vertices, edges)).collect()}
    assert got == bf.core_numbers(vertices, edges)
    assert len(asked) > 3 and not any(0 in ids for ids in asked)


@pytest.fixture(scope="module")
def hub(spark):
    """One account that 3,000 others follow, in pairs that follow each other."""
    edges = [(v, 0) for v in range(1, 3001)] + [(v, v + 1) for v in range(1, 3000, 2)]
    return graph(spark, range(3001), edges)


def test_no_partition_holds_a_whole_hot_account(spark, hub):
    incoming = hub.edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    with SpreadEdges(incoming) as spread:
        held = spread.edges.where("src = 0").groupBy(F.spark_partition_id()).count().collect()
        assert len(held) > 2 and max(r["count"] for r in held) < 1500
        senders = spark.createDataFrame([(0, "a"), (2, "b"), (9999, "c")], "src bigint, what string")
        assert spread.leaving(senders).groupBy("what").count().collect() and spread.leaving(senders).count() == 3001


def test_a_hub_forms_no_pairs_of_its_followers(spark, hub):
    found = cohesion.triangle_counts(hub)
    assert {(r.neighbours, r.triangles) for r in found.where("id > 0").collect()} == {(2, 1)}
    assert found.where("id = 0").first().triangles == 1500
    assert {r.component for r in connected_components(hub).collect()} == {0}


def test_follower_ages_need_no_join_on_the_followed(spark, small_dir):
    plan = follow_graph.mean_follower_age(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == 1

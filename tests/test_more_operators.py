"""Joins, message aggregation, labelled scans, vertex programs and the smaller loops."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from graphtables.graph import Graph
from graphtables.operators import degrees as deg
from graphtables.operators.components import connected_components
from graphtables.operators.joins import join_vertices, left_join_vertices, outer_join_vertices
from graphtables.operators.pagerank import pagerank, sort_by_rank
from graphtables.operators.paths import hop_distances
from graphtables.operators.pregel import pregel
from graphtables.plans import part_sequence
from graphtables.sources.labeled_nodes import scan_labeled_nodes

from .compare import assert_same
from .fixtures import follower_graph


def test_aggregate_messages(spark):
    g = follower_graph(spark)
    got = {r.id: r.msg for r in deg.aggregate_messages(g, F.col("src_age"), F.max, vertex_columns=["age"]).collect()}
    assert got == {1: 42, 2: 65, 3: 55, 4: 27, 6: 65}
    both = deg.aggregate_messages(g, F.col("weight"), {"n": F.count, "total": F.sum}).collect()
    assert {r.id: (r.n, r.total) for r in both}[6] == (2, 6)


def test_vertex_joins_keep_every_vertex(spark):
    g = follower_graph(spark)
    # Made-up side table: id 2 is listed twice, id 9 is not a vertex, id 3 has a null value.
    t = spark.createDataFrame([(2, "b2"), (2, "a2"), (9, "x"), (3, None)], "id bigint, nick string")
    out = outer_join_vertices(g, t, nick=F.coalesce(F.col("nick"), F.lit("-")),
                              known=F.col("_matched")).vertices
    rows = {r.id: (r.nick, r.known) for r in out.collect()}
    assert rows == {1: ("-", False), 2: ("a2", True), 3: ("-", True), 4: ("-", False), 5: ("-", False), 6: ("-", False)}
    upd = {r.id: r.name for r in join_vertices(g, t, name=F.col("nick")).vertices.collect()}
    assert upd[2] == "a2" and upd[3] is None and upd[1] == "Alice"
    lj = {r.id: r.tag for r in left_join_vertices(g.vertices, t, tag=F.when(F.col("_matched"), "yes").otherwise("no")).collect()}
    assert lj == {1: "no", 2: "yes", 3: "yes", 4: "no", 5: "no", 6: "no"}


def test_orphan_endpoints_become_vertices(spark):
    v = spark.createDataFrame([(1, "a")], "id bigint, name string")
    e = spark.createDataFrame([(1, 9)], "src bigint, dst bigint")
    rows = sorted((r.id, r.name) for r in Graph.from_tables(v, e).vertices.collect())
    assert rows == [(1, "a"), (9, None)]


def test_labeled_scan(spark):
    # Made-up node export rows.
    nodes = spark.createDataFrame(
        [(1, ["user"], "Ana", 31, "f"), (2, ["user", "admin"], "Kim", None, None), (3, ["company"], "Acme", None, None),
         (4, ["User"], "Bo", 20, "m"), (5, None, "Cy", 40, "m"), (6, ["user", "user"], "Di", 50, "f"),
         (1, ["user"], "Ana", 31, "f")],
        "node_id bigint, labels array<string>, name string, age int, sex string")
    rows = sorted(tuple(r) for r in scan_labeled_nodes(nodes, "user", ["name", "age", "sex"]).collect())
    assert rows == [("Ana", 31, "f"), ("Ana", 31, "f"), ("Di", 50, "f"), ("Kim", None, None)]
    missing = scan_labeled_nodes(nodes, "company", ["name", "segment"], {"segment": IntegerType()}).collect()
    assert [(r.name, r.segment) for r in missing] == [("Acme", None)]


def test_pregel_max_propagation(spark):
    g = follower_graph(spark)
    out = pregel(g, init={"best": F.col("age")},
                 send=F.when(F.col("src_best") > F.col("dst_best"), F.col("src_best")),
                 merge=F.max, update={"best": F.greatest("best", "msg")})
    got = {r.id: r.best for r in out.collect()}
    assert got == {1: 65, 2: 65, 3: 65, 4: 65, 5: 55, 6: 65}


def test_pregel_round_cap_returns_current_state(spark):
    e = spark.createDataFrame([(1, 2), (2, 3), (3, 4)], "src bigint, dst bigint")
    g = Graph.from_edges(e)
    out = pregel(g, init={"hops": F.when(F.col("id") == 1, F.lit(0))}, send=F.col("src_hops") + 1,
                 merge=F.min, update={"hops": F.least("hops", "msg")}, max_rounds=2)
    assert {r.id: r.hops for r in out.collect()} == {1: 0, 2: 1, 3: 2, 4: None}


def test_components_and_hops(spark):
    e = spark.createDataFrame([(5, 1), (2, 3), (3, 2), (7, 7), (4, 3)], "src bigint, dst bigint")
    v = spark.createDataFrame([(i,) for i in range(1, 9)], "id bigint")
    g = Graph.from_tables(v, e)
    comp = {r.id: r.component for r in connected_components(g).collect()}
    assert comp == {1: 1, 5: 1, 2: 2, 3: 2, 4: 2, 6: 6, 7: 7, 8: 8}
    hops = {r.id: r.hops for r in hop_distances(g, 4).collect()}
    assert hops == {1: None, 2: 2, 3: 1, 4: 0, 5: None, 6: None, 7: None, 8: None}
    assert {r.hops for r in hop_distances(g, 99).collect()} == {None}


def test_sort_by_rank_breaks_ties_by_id(spark):
    ranks = pagerank(follower_graph(spark), 0.0001)
    assert [r.id for r in sort_by_rank(ranks).collect()] == [1, 2, 6, 4, 3, 5]
    assert [r.id for r in sort_by_rank(ranks, 2).collect()] == [1, 2]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_part_sequence_jobs_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(part_sequence.part_sequence_degrees(spark, d), d, part_sequence.PART_SEQUENCE_DEGREES_SQL)
    assert_same(part_sequence.part_sequence_follower_report(spark, d), d,
                part_sequence.PART_SEQUENCE_FOLLOWER_REPORT_SQL)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_invite_channel_summary_matches_sql(spark, request, which):
    from graphtables.plans import invites

    d = request.getfixturevalue(which)
    assert_same(invites.invite_channel_summary(spark, d), d, invites.INVITE_CHANNEL_SUMMARY_SQL)

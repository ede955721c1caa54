"""Iterative jobs on the small and odd tables against plain-Python versions of the algorithms."""

import pandas as pd
import pytest

from graphtables.plans import invites, part_sequence, paths, ranking, text_exports
from graphtables.plans.follow_graph import GRAPH_VERTICES_SQL

from . import brute_force as bf
from .compare import duck


def follow_graph_rows(data_dir):
    vertices = {r[0] for r in duck(data_dir, GRAPH_VERTICES_SQL)[["id"]].itertuples(index=False)}
    edges = [tuple(r) for r in duck(data_dir, "SELECT src, dst, weight FROM follows").itertuples(index=False)]
    edges = [(int(s), int(d), None if pd.isna(w) else int(w)) for s, d, w in edges]
    return {int(v) for v in vertices}, edges


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_ranks_with_degrees(spark, data_dir):
    vertices, edges = follow_graph_rows(data_dir)
    want = bf.pagerank(vertices, [(s, d) for s, d, _ in edges], 0.0001)
    got = ranking.ranked_users_with_degrees(spark, data_dir).collect()
    assert len(got) == len(vertices)
    for r in got:
        assert abs(r.rank - want[r.id]) < 2e-6
    order = sorted(got, key=lambda r: r.position)
    assert [r.position for r in order] == list(range(1, len(got) + 1))
    # By the full rank, of which the report shows six places; equal ranks by id.
    assert all(want[a.id] > want[b.id] + 1e-9 or abs(want[a.id] - want[b.id]) <= 1e-9 for a, b in zip(order, order[1:]))
    assert all(a.id < b.id for a, b in zip(order, order[1:]) if want[a.id] == want[b.id])
    indeg = {}
    for _, d, _ in edges:
        indeg[d] = indeg.get(d, 0) + 1
    assert all(r.in_degree == indeg.get(r.id, 0) for r in got)


def test_shortest_routes(spark, data_dir):
    vertices, edges = follow_graph_rows(data_dir)
    source = paths.default_source(spark, data_dir)
    want = bf.shortest_routes(vertices, [(s, d, w) for s, d, w in edges if w is not None], source)
    got = {r.id: (r.distance, r.route) for r in paths.shortest_routes_from_source(spark, data_dir).collect()}
    assert got == want
    dist_only = {r.id: r.distance for r in paths.shortest_distances_only(spark, data_dir).collect()}
    assert dist_only == {k: v[0] for k, v in want.items()}


def test_hops_and_components(spark, data_dir):
    vertices, edges = follow_graph_rows(data_dir)
    source = paths.default_source(spark, data_dir)
    want = bf.hops(vertices, [(s, d) for s, d, _ in edges], source)
    got = {r.id: r.hops for r in paths.hop_distances_from_source(spark, data_dir).collect()}
    assert got == want
    comp = {r.id: r.component for r in paths.weakly_connected_components(spark, data_dir).collect()}
    assert comp == bf.components(vertices, [(s, d) for s, d, _ in edges])


def test_invite_chains(spark, data_dir):
    rows = duck(data_dir, "SELECT inviter_id, invitee_id, reward_points FROM invites").itertuples(index=False)
    edges = [(int(a), int(b), int(w)) for a, b, w in rows]
    people = duck(data_dir, "SELECT DISTINCT user_id FROM people WHERE user_id IS NOT NULL")["user_id"]
    vertices = {int(v) for v in people} | {a for a, _, _ in edges} | {b for _, b, _ in edges}
    want = bf.longest_paths(vertices, edges, lambda w: 1 + w)
    got = {r.id: (r.distance, r.origin, r.hops, r.hop_origin)
           for r in invites.invite_chain_longest_paths(spark, data_dir).collect()}
    assert got == want
    desc = {r.id: (r.descendants, r.depth) for r in invites.invite_descendant_counts(spark, data_dir).collect()}
    assert desc == bf.descendants([(a, b) for a, b, _ in edges])
    top = invites.longest_invite_chains_top_k(spark, data_dir).orderBy("position").collect()
    expect = sorted(want.items(), key=lambda kv: (-kv[1][0], kv[0]))[:10]
    assert [(r.id, r.distance, r.origin) for r in top] == [(k, v[0], v[1]) for k, v in expect]


def test_part_sequence_paths(spark, small_dir):
    dense_sql = """SELECT a.l_partkey AS src, b.l_partkey AS dst, CAST(trunc(b.l_quantity) AS BIGINT) AS w
                   FROM lineitem a JOIN lineitem b ON a.l_orderkey = b.l_orderkey AND b.l_linenumber = a.l_linenumber + 1"""
    dense = [tuple(int(x) for x in r) for r in duck(small_dir, dense_sql).itertuples(index=False)]
    parts = {int(r.p_partkey): int(r.p_size) for r in duck(small_dir, "SELECT p_partkey, p_size FROM part").itertuples()}
    vertices = set(parts) | {s for s, _, _ in dense} | {d for _, d, _ in dense}
    want = bf.shortest_routes(vertices, dense, 2)
    got = {r.id: (r.distance, r.route) for r in part_sequence.part_sequence_shortest_routes(spark, small_dir).collect()}
    assert got == want
    dag = [(s, d, w) for s, d, w in dense if s in parts and d in parts and parts[s] // 10 < parts[d] // 10]
    lp = {r.id: (r.distance, r.origin, r.hops, r.hop_origin)
          for r in part_sequence.part_sequence_longest_paths(spark, small_dir).collect()}
    assert lp == bf.longest_paths(vertices, dag, lambda w: 1 + w)
    dist = {r.id: r.distance for r in part_sequence.part_sequence_distances_only(spark, small_dir).collect()}
    assert dist == {k: v[0] for k, v in bf.shortest_routes(vertices, dag, 2).items()}


def test_named_ranks_from_text_exports(spark, data_dir):
    parsed = text_exports.parse_edge_list(spark, data_dir).select("src", "dst").collect()
    edges = [(r.src, r.dst) for r in parsed]
    vertices = {s for s, _ in edges} | {d for _, d in edges}
    want = bf.pagerank(vertices, edges, 0.001)
    got = text_exports.named_ranks_from_text_exports(spark, data_dir).collect()
    names = text_exports.parse_name_list(spark, data_dir).collect()
    expected_rows = sum(1 for n in names if n.id in vertices)
    assert len(got) == expected_rows
    assert all(abs(r.rank - want[r.id]) < 2e-6 for r in got)

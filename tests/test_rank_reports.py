"""Rank reports, route-to-target jobs and the custom vertex program against plain Python."""

from collections import defaultdict

import pandas as pd

from graphtables.plans import part_sequence, paths, ranking
from graphtables.plans.follow_graph import GRAPH_VERTICES_SQL

from . import brute_force as bf
from .compare import duck


def _vertices(d):
    v = duck(d, GRAPH_VERTICES_SQL)
    return {int(r.id): r for r in v.itertuples(index=False)}


def _edges(d):
    rows = duck(d, "SELECT src, dst, weight FROM follows").itertuples(index=False)
    return [(int(s), int(t), None if pd.isna(w) else int(w)) for s, t, w in rows]


def test_subgraph_and_strong_ranks(spark, small_dir):
    verts, edges = _vertices(small_dir), _edges(small_dir)
    adults = {k for k, r in verts.items() if not pd.isna(r.age) and r.age >= 30}
    want = bf.pagerank(adults, [(s, t) for s, t, _ in edges if s in adults and t in adults], 0.001)
    got = {r.id: r.rank for r in ranking.pagerank_adult_subgraph(spark, small_dir).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 2e-6 for k in want)
    want = bf.pagerank(set(verts), [(s, t) for s, t, w in edges if w is not None and w > 5], 0.001)
    got = {r.id: r.rank for r in ranking.pagerank_strong_follows(spark, small_dir).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 2e-6 for k in want)


def test_top_k_and_per_city(spark, small_dir):
    verts, edges = _vertices(small_dir), _edges(small_dir)
    ranks = {k: round(v, 6) for k, v in bf.pagerank(set(verts), [(s, t) for s, t, _ in edges], 0.0001).items()}
    order = sorted(ranks, key=lambda k: (-ranks[k], k))[:20]
    top = ranking.top_k_ranked_users(spark, small_dir).orderBy("position").collect()
    assert [(r.position, r.id) for r in top] == list(enumerate(order, start=1))
    assert all(r.name == (None if pd.isna(verts[r.id].name) else verts[r.id].name) for r in top)
    ranks3 = {k: round(v, 6) for k, v in bf.pagerank(set(verts), [(s, t) for s, t, _ in edges], 0.001).items()}
    by_city = defaultdict(list)
    for k, r in verts.items():
        if not pd.isna(r.city):
            by_city[r.city].append(k)
    want = {(c, i + 1, k) for c, ids in by_city.items()
            for i, k in enumerate(sorted(ids, key=lambda k: (-ranks3[k], k))[:3])}
    got = {(r.city, r.position, r.id) for r in ranking.top_ranked_users_per_city(spark, small_dir).collect()}
    assert got == want
    named = ranking.named_ranks_from_tables(spark, small_dir).collect()
    people = duck(small_dir, "SELECT count(*) AS n FROM people")["n"][0]
    assert len(named) == people and all(abs(r.rank - ranks3[r.id]) < 2e-6 for r in named)


def test_routes_to_targets(spark, small_dir):
    verts, edges = _vertices(small_dir), _edges(small_dir)
    source, target = paths.default_source(spark, small_dir), paths.default_target(spark, small_dir)
    want = bf.shortest_routes(set(verts), [e for e in edges if e[2] is not None], source)[target]
    got = paths.shortest_route_to_target(spark, small_dir).collect()
    assert [(r.source, r.target, r.distance, r.route) for r in got] == [(source, target, want[0], want[1])]
    missing = paths.shortest_route_to_target(spark, small_dir, source=source, target=-1).collect()
    assert missing == []
    got = part_sequence.part_sequence_route_to_target(spark, small_dir).collect()
    assert len(got) == 1 and got[0].source == 2 and got[0].target == 5


def test_part_ranks(spark, small_dir):
    sql = """SELECT a.l_partkey AS src, b.l_partkey AS dst FROM lineitem a JOIN lineitem b
             ON a.l_orderkey = b.l_orderkey AND b.l_linenumber = a.l_linenumber + 1
             WHERE CAST(trunc(b.l_quantity) AS BIGINT) <= 5"""
    edges = [(int(s), int(t)) for s, t in duck(small_dir, sql).itertuples(index=False)]
    parts = {int(p) for p in duck(small_dir, "SELECT p_partkey FROM part")["p_partkey"]}
    want = bf.pagerank(parts | {s for s, _ in edges} | {t for _, t in edges}, edges, 0.001)
    got = {r.id: r.rank for r in part_sequence.part_sequence_pagerank(spark, small_dir).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 2e-6 for k in want)


def test_custom_vertex_program(spark, small_dir):
    verts, edges = _vertices(small_dir), _edges(small_dir)
    age = {k: (int(r.age) if not pd.isna(r.age) and 0 <= r.age <= 119 else None) for k, r in verts.items()}
    preds = defaultdict(set)
    for s, t, _ in edges:
        preds[t].add(s)
    want = {}
    for v in verts:
        seen, stack = {v}, [v]
        while stack:
            for u in preds[stack.pop()]:
                if u not in seen:
                    seen.add(u)
                    stack.append(u)
        known = [age[u] for u in seen if age[u] is not None]
        want[v] = max(known) if known else None
    got = {r.id: r.oldest_upstream_age for r in paths.oldest_upstream_age(spark, small_dir).collect()}
    assert got == want

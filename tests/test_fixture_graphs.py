"""Operators on the small follower graph and edge list, against hand-worked values."""

import pytest
from pyspark.sql import functions as F

from graphtables.graph import Graph
from graphtables.operators import degrees as deg
from graphtables.operators import structure as st
from graphtables.operators.pagerank import pagerank
from graphtables.operators.paths import CycleError, descendant_counts, longest_paths, shortest_path_to, shortest_paths
from graphtables.operators.spread import SpreadEdges
from graphtables.plans.follow_graph import follower_report_of
from graphtables.session import new_state_dir
from graphtables.sources import text_lists as tl
from graphtables.sources.part_sequence import part_graph

from .fixtures import EDGE_LIST_LINES, NAME_LINES, follower_graph, lines_frame


def as_dict(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) if len(cols) > 1 else r[cols[0]] for r in df.collect()}


def test_filters_and_maps(spark):
    g = follower_graph(spark)
    assert sorted(r.id for r in st.filter_vertices(g, F.col("age") > 30).collect()) == [3, 4, 5, 6]
    assert sorted((r.src, r.dst) for r in st.filter_edges(g, F.col("weight") > 5).collect()) == [(2, 1), (5, 3)]
    t = st.filter_triplets(g, F.col("weight") > 5, ["name"], ["weight"])
    sentences = sorted(f"{r.src_name} likes {r.dst_name}" for r in t.collect())
    assert sentences == ["Bob likes Alice", "Ed likes Charlie"]
    aged = st.map_vertices(g, age=F.col("age") + 10).vertices
    assert [r.age for r in aged.orderBy("id").collect()] == [38, 37, 75, 52, 65, 60]
    doubled = st.map_edges(g, weight=F.col("weight") * 2).edges
    assert [r.weight for r in doubled.orderBy("src", "dst").collect()] == [14, 4, 8, 6, 2, 4, 16, 6]
    sub = st.subgraph(g, F.col("age") >= 30)
    assert sorted(r.id for r in sub.vertices.collect()) == [3, 4, 5, 6]
    assert sorted((r.src, r.dst) for r in sub.edges.collect()) == [(3, 6), (5, 3), (5, 6)]


def test_degrees_and_max_degree(spark):
    g = follower_graph(spark)
    d = as_dict(deg.in_out_degrees(g), "id", "in_degree", "out_degree")
    assert d == {1: (2, 0), 2: (2, 2), 3: (1, 2), 4: (1, 1), 5: (0, 3), 6: (2, 0)}
    top = {r.kind: (r.id, r.degree) for r in deg.max_degree(g).collect()}
    assert top == {"out": (5, 3), "in": (1, 2), "total": (2, 4)}
    empty = Graph(g.vertices, g.edges.where(F.lit(False)))
    assert deg.max_degree(empty).count() == 0


def test_follower_report(spark):
    rep = as_dict(follower_report_of(follower_graph(spark)), "id", "oldest_follower_id", "report")
    assert rep[1] == (4, "David is the oldest follower of Alice.")
    assert rep[2] == (3, "Charlie is the oldest follower of Bob.")
    assert rep[5] == (None, "Ed does not have any followers.")
    assert rep[6][0] == 3


def test_oldest_follower_tie_goes_to_smallest_id(spark):
    v = spark.createDataFrame([(2, "a", 30), (3, "b", 30), (4, "c", 10)], "id bigint, name string, age int")
    e = spark.createDataFrame([(3, 4, 1), (2, 4, 1)], "src bigint, dst bigint, weight int")
    old = deg.oldest_follower(Graph.from_tables(v, e)).collect()
    assert [(r.id, r.follower_id) for r in old] == [(4, 2)]


def test_pagerank_follower_graph(spark):
    ranks = as_dict(pagerank(follower_graph(spark), 0.0001), "id", "rank")
    want = {1: 1.792413, 2: 0.996965, 3: 0.699624, 4: 0.968872, 5: 0.545162, 6: 0.996965}
    assert {k: round(v, 6) for k, v in ranks.items()} == want


def test_pagerank_edge_list_keeps_parallel_edges(spark):
    edges = tl.parse_edge_list(lines_frame(spark, EDGE_LIST_LINES)).select("src", "dst")
    ranks = as_dict(pagerank(Graph.from_edges(edges), 0.001), "id", "rank")
    assert {k: round(v, 6) for k, v in ranks.items()} == {1: 0.2353, 2: 3.364313, 3: 0.150192, 4: 0.250194}


def test_pagerank_isolated_vertex_and_no_edges(spark):
    g = follower_graph(spark)
    v7 = g.vertices.unionByName(spark.createDataFrame([(7, "Gus", 20)], "id bigint, name string, age int"))
    ranks = pagerank(Graph(v7, g.edges), 0.0001)
    assert abs(sum(r.rank for r in ranks.collect()) - 7) < 1e-9
    flat = pagerank(Graph(g.vertices, g.edges.where(F.lit(False))), 0.0001)
    assert {round(r.rank, 9) for r in flat.collect()} == {1.0}


def test_shortest_routes(spark):
    g = follower_graph(spark)
    from2 = as_dict(shortest_paths(g, 2), "id", "distance", "route")
    assert from2[1] == (3.0, [2, 4, 1]) and from2[2] == (0.0, [2]) and from2[4] == (2.0, [2, 4])
    assert from2[3] == (None, []) and from2[5] == (None, [])
    from5 = as_dict(shortest_paths(g, 5), "id", "distance", "route")
    assert from5[1] == (5.0, [5, 2, 4, 1]) and from5[3] == (8.0, [5, 3]) and from5[6] == (3.0, [5, 6])
    to5 = shortest_path_to(g, 2, 5).collect()
    assert [(r.source, r.target, r.distance, r.route) for r in to5] == [(2, 5, None, [])]


def test_route_ties_and_fractional_weights(spark):
    e = spark.createDataFrame([(1, 2, 1.0), (1, 3, 1.0), (2, 4, 1.0), (3, 4, 1.0), (4, 5, 2.0), (1, 5, 4.0)],
                              "src bigint, dst bigint, weight double")
    r = as_dict(shortest_paths(Graph.from_edges(e), 1), "id", "distance", "route")
    assert r[4] == (2.0, [1, 2, 4]) and r[5] == (4.0, [1, 5])
    e2 = spark.createDataFrame([(1, 2, 0.5), (2, 3, 0.5)], "src bigint, dst bigint, weight double")
    assert as_dict(shortest_paths(Graph.from_edges(e2), 1), "id", "distance")[3] == 1.0


def test_cached_edges_are_not_sorted_again(spark):
    """Only the senders are sorted for a join with the cached edges."""
    for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"):
        spark.conf.set(name, "-1")
    try:
        with SpreadEdges(spark.range(1000).select((F.col("id") % 100).alias("src"), F.col("id").alias("dst"))) as edges:
            sent = edges.leaving(spark.range(50).select(F.col("id").alias("src"), F.lit(1).alias("value")))
            assert len(sent.collect()) == 500
            plan = sent._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    finally:
        for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"):
            spark.conf.unset(name)
    assert "SortMergeJoin" in plan and plan.count(" Sort [") == 1


def test_ranks_select_their_edges_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    edges = spark.createDataFrame([(1, 2), (2, 1), (2, 3)], "src bigint, dst bigint")
    ranks = pagerank(Graph(spark.range(1, 4), edges.mapInArrow(counted, edges.schema)), 0.01)
    assert ranks.count() == 3 and seen.value == 3


def test_order_lines_are_joined_once(spark):
    part = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], "p_partkey bigint, p_name string, p_size int")
    lines = spark.createDataFrame([(1, 1, 1, 3.0), (1, 2, 2, 4.0)], "l_orderkey bigint, l_linenumber int, l_partkey bigint, l_quantity double")
    edges = part_graph(part, lines).edges
    assert [tuple(r) for r in edges.collect()] == [(1, 2, 4)]
    assert edges.inputFiles() and all("part-sequence" in f for f in edges.inputFiles())


def test_every_route_is_written_once(spark):
    """A dearer first route to 3 is followed by two cheaper ones; the rounds must not carry routes along."""
    e = spark.createDataFrame([(1, 3, 9), (1, 2, 1), (2, 3, 5), (2, 4, 1), (4, 3, 1), (3, 5, 1)], "src bigint, dst bigint, weight int")
    state = new_state_dir(spark, "routes-once")
    assert as_dict(shortest_paths(Graph.from_edges(e), 1, state_dir=state), "id", "route")[5] == [1, 2, 4, 3, 5]
    assert sorted(r.id for r in spark.read.parquet(f"{state}/routes").collect()) == [1, 2, 3, 4, 5]


def test_negative_cycle_raises(spark):
    e = spark.createDataFrame([(1, 2, 1), (2, 1, -2)], "src bigint, dst bigint, weight int")
    with pytest.raises(RuntimeError):
        shortest_paths(Graph.from_edges(e), 1).collect()


def test_longest_paths(spark):
    lp = as_dict(longest_paths(follower_graph(spark), "weight"), "id", "distance", "origin", "hops", "hop_origin")
    assert {k: v[0] for k, v in lp.items()} == {1: 22, 2: 14, 3: 9, 4: 17, 5: 0, 6: 13}
    assert {k: v[2] for k, v in lp.items()} == {1: 4, 2: 2, 3: 1, 4: 3, 5: 0, 6: 2}
    assert {v[1] for v in lp.values()} == {5} and {v[3] for v in lp.values()} == {5}


def test_longest_paths_origin_tie_prefers_fewer_edges(spark):
    e = spark.createDataFrame([(1, 2, 0), (2, 4, 0), (3, 4, 1)], "src bigint, dst bigint, weight int")
    lp = as_dict(longest_paths(Graph.from_edges(e), "weight"), "id", "distance", "origin")
    assert lp[4] == (2, 3)


def test_longest_paths_and_descendants_reject_cycles(spark):
    edges = tl.parse_edge_list(lines_frame(spark, EDGE_LIST_LINES)).select("src", "dst", F.col("attr").alias("weight"))
    with pytest.raises(CycleError):
        longest_paths(Graph.from_edges(edges), "weight")
    with pytest.raises(CycleError):
        descendant_counts(edges)


def test_names_join(spark):
    from graphtables.operators.joins import join_names

    edges = tl.parse_edge_list(lines_frame(spark, EDGE_LIST_LINES)).select("src", "dst")
    names = tl.parse_name_list(lines_frame(spark, NAME_LINES)).select("id", "name")
    out = join_names(pagerank(Graph.from_edges(edges), 0.001), names)
    assert sorted((r.name, round(r.rank, 6)) for r in out.collect())[0] == ("Mike", 0.2353)

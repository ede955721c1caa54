"""Follow-graph jobs against plain SQL over the same tables, on the small and the odd data."""

import pytest

from graphtables.plans import follow_graph as fg

from .compare import assert_same

CASES = [
    (fg.graph_vertices, fg.GRAPH_VERTICES_SQL),
    (fg.graph_edges, fg.GRAPH_EDGES_SQL),
    (fg.users_over_30, fg.USERS_OVER_30_SQL),
    (fg.strong_follows, fg.STRONG_FOLLOWS_SQL),
    (fg.strong_follow_sentences, fg.STRONG_FOLLOW_SENTENCES_SQL),
    (fg.ages_in_ten_years, fg.AGES_IN_TEN_YEARS_SQL),
    (fg.doubled_follow_weights, fg.DOUBLED_FOLLOW_WEIGHTS_SQL),
    (fg.adult_follow_subgraph, fg.ADULT_FOLLOW_SUBGRAPH_SQL),
    (fg.follow_triplets, fg.FOLLOW_TRIPLETS_SQL),
    (fg.in_degrees, fg.IN_DEGREES_SQL),
    (fg.out_degrees, fg.OUT_DEGREES_SQL),
    (fg.total_degrees, fg.TOTAL_DEGREES_SQL),
    (fg.users_with_degrees, fg.USERS_WITH_DEGREES_SQL),
    (fg.max_degree_users, fg.MAX_DEGREE_USERS_SQL),
    (fg.mean_follower_age, fg.MEAN_FOLLOWER_AGE_SQL),
    (fg.incoming_weight_totals, fg.INCOMING_WEIGHT_TOTALS_SQL),
    (fg.follower_report, fg.FOLLOWER_REPORT_SQL),
    (fg.orphan_follow_endpoints, fg.ORPHAN_FOLLOW_ENDPOINTS_SQL),
    (fg.in_degree_distribution, fg.IN_DEGREE_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)

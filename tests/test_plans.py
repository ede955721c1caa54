"""Physical plans: filters and column choices reach the Parquet scan; no Python UDFs run."""

import pytest

from graphtables.plans import follow_graph, neighbourhood


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_filter_and_projection_reach_the_scan(spark, small_dir, capsys):
    text = plan_text(follow_graph.strong_follows(spark, small_dir), capsys)
    assert "GreaterThan(weight,5)" in text
    text = plan_text(follow_graph.in_degrees(spark, small_dir), capsys)
    assert "ReadSchema: struct<dst:bigint>" in text


@pytest.mark.parametrize("job", [follow_graph.follower_report, follow_graph.follow_triplets,
                                 follow_graph.users_with_degrees, neighbourhood.friend_of_friend_suggestions,
                                 neighbourhood.approx_second_degree_followers])
def test_no_python_evaluation(spark, small_dir, capsys, job):
    text = plan_text(job(spark, small_dir), capsys)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text

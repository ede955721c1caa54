"""Approximate jobs against exact answers, and the learning jobs against held-out data."""

import math

import pytest

from graphtables.plans import learning, neighbourhood

from .compare import duck


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def within(est, exact, rel):
    return abs(est - exact) <= rel * exact


def test_distinct_followers(spark, data_dir):
    exact = dict(duck(data_dir, "SELECT dst, count(DISTINCT src) FROM follows GROUP BY dst").itertuples(index=False))
    got = {r.id: r.followers_estimate for r in neighbourhood.approx_distinct_followers(spark, data_dir).collect()}
    assert set(got) == set(exact)
    assert all(within(got[k], v, 0.15) for k, v in exact.items())
    assert sum(within(got[k], v, 0.05) for k, v in exact.items()) >= 0.99 * len(exact)
    assert all(abs(got[k] - v) <= 1 for k, v in exact.items() if v <= 100)


def test_second_degree_followers(spark, data_dir):
    exact = dict(duck(data_dir, neighbourhood.TWO_HOP_FOLLOWER_COUNTS_SQL).itertuples(index=False))
    got = {r.id: r.estimate for r in neighbourhood.approx_second_degree_followers(spark, data_dir).collect()}
    assert set(got) == set(exact)
    assert all(within(got[k], v, 0.25) for k, v in exact.items())
    assert sum(within(got[k], v, 0.10) for k, v in exact.items()) >= 0.99 * len(exact)


def test_in_degree_quantiles(spark, data_dir):
    degs = sorted(duck(data_dir, "SELECT count(*) AS d FROM follows GROUP BY dst")["d"].tolist())
    n = len(degs)
    for r in neighbourhood.approx_in_degree_quantiles(spark, data_dir).collect():
        assert r.in_degree in degs
        frac = sum(1 for d in degs if d <= r.in_degree) / n
        # The rank of the value must be within 0.001 of p, or the value must cover p exactly.
        lo = sum(1 for d in degs if d < r.in_degree) / n
        assert lo - 0.001 <= r.p <= frac + 0.001


def test_heavy_hitters(spark, data_dir):
    total = duck(data_dir, "SELECT count(*) AS n FROM follows")["n"][0]
    shares = {k: v / total for k, v in duck(data_dir, "SELECT dst, count(*) FROM follows GROUP BY dst").itertuples(index=False)}
    got = {r.id: r.share_estimate for r in neighbourhood.heavy_hitter_followed_users(spark, data_dir).collect()}
    assert {k for k, s in shares.items() if s >= 0.01} <= set(got)
    assert all(shares[k] >= 0.008 and abs(v - shares[k]) <= 0.001 for k, v in got.items())


def test_edge_sample(spark, data_dir):
    n = duck(data_dir, "SELECT count(*) AS n FROM follows")["n"][0]
    a = neighbourhood.follow_edge_sample(spark, data_dir)
    f = 0.01
    assert abs(a.count() - f * n) <= 5 * math.sqrt(n * f * (1 - f)) + 1
    assert sorted(a.collect()) == sorted(neighbourhood.follow_edge_sample(spark, data_dir).collect())
    follows = spark.read.parquet(f"{data_dir}/follows.parquet").select(*a.columns)
    assert a.exceptAll(follows).count() == 0


def test_learning_jobs(spark, mid_dir):
    preds, m = learning.predict_missing_sex_with_metrics(spark, mid_dir)
    missing = duck(mid_dir, """SELECT count(DISTINCT user_id) FROM people WHERE user_id NOT IN (
        SELECT user_id FROM people WHERE lower(trim(sex)) IN ('f', 'm'))""").iloc[0, 0]
    rows = preds.collect()
    assert len(rows) >= missing > 0
    assert all(r.predicted_sex in ("f", "m") and 0.0 <= r.probability_f <= 1.0 for r in rows)
    assert m["heldout_rows"] > 100 and 0.0 <= m["heldout_accuracy"] <= 1.0
    top, lm = learning.follow_link_prediction_with_metrics(spark, mid_dir)
    assert lm["auc"] > 0.6
    assert top.groupBy("user_id").count().where("count > 10").count() == 0

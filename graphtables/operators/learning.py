"""Learning on the follow graph with Spark ML: missing-attribute prediction and link prediction.

Features are built with DataFrame joins and aggregations; models are Spark ML logistic
regressions, whose training is a distributed aggregation over the feature rows.  Every
split is decided by a hash of the row's key, so runs are repeatable.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..graph import Graph
from ..session import keep
from .two_steps import pairs_through

SEED = 42


def _holdout(key_cols: list[str], fraction: float, salt: int = 0) -> F.Column:
    """True for about ``fraction`` of rows, chosen by a hash of the key (repeatable).

    Splits made with different ``salt`` values are independent of each other.
    """
    buckets = 10_000
    h = F.xxhash64(*[F.col(c) for c in key_cols], F.lit(SEED + salt))
    return F.pmod(h, F.lit(buckets)) < F.lit(int(fraction * buckets))


def _fit(estimator: LogisticRegression, data: DataFrame, features: list[str | F.Column]) -> F.Column:
    """Fit a logistic regression and return its probability of the positive class as a Column.

    Only the fitted coefficients (one number per feature) come back to the driver; scoring
    is ``sigmoid(intercept + sum(coef * feature))`` in Spark expressions, so it runs in
    generated code and no model object is shipped to the tasks.
    """
    model = estimator.fit(data)
    coefs = [float(c) for c in model.coefficients.toArray()]
    margin = F.lit(float(model.intercept))
    for feature, c in zip(features, coefs):
        margin = margin + F.lit(c) * (F.col(feature) if isinstance(feature, str) else feature)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


# --- missing attribute: declared sex ------------------------------------------------------

def _smoothed_rate(pos: F.Column, n: F.Column, prior: float, strength: float = 10.0) -> F.Column:
    return (pos + F.lit(prior * strength)) / (n + F.lit(strength))


def sex_features(graph: Graph, label: DataFrame) -> DataFrame:
    """Per vertex: neighbour and profile features for predicting declared sex.

    ``label`` is ``(id, is_f)`` for users with a known sex.  Features are the smoothed share
    of women among the accounts a user follows and among its followers, and the smoothed
    share of women among users with the same first name and the same city (leaving the user
    out of its own groups).
    """
    v = graph.vertices.select("id", "name", "city", "age").join(label, "id", "left")
    prior_row = label.agg(F.avg("is_f").alias("p")).first()
    prior = float(prior_row["p"]) if prior_row and prior_row["p"] is not None else 0.5
    e = graph.edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    lab = label.select(F.col("id").alias("nb"), "is_f")
    out_nb = (e.join(lab.withColumnRenamed("nb", "dst"), "dst")
              .groupBy(F.col("src").alias("id")).agg(F.sum("is_f").alias("of"), F.count(F.lit(1)).alias("on")))
    in_nb = (e.join(lab.withColumnRenamed("nb", "src"), "src")
             .groupBy(F.col("dst").alias("id")).agg(F.sum("is_f").alias("if_"), F.count(F.lit(1)).alias("in_")))
    first = F.lower(F.split(F.trim(F.col("name")), " +").getItem(0))
    v = v.withColumn("first", first)
    by_first = v.where(F.col("is_f").isNotNull()).groupBy("first").agg(F.sum("is_f").alias("ff"), F.count(F.lit(1)).alias("fn"))
    by_city = v.where(F.col("is_f").isNotNull()).groupBy("city").agg(F.sum("is_f").alias("cf"), F.count(F.lit(1)).alias("cn"))
    own = F.coalesce(F.col("is_f"), F.lit(0.0))
    known = F.when(F.col("is_f").isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0))
    feats = (v.join(out_nb, "id", "left").join(in_nb, "id", "left")
             .join(by_first, "first", "left").join(by_city, "city", "left").na.fill(0, ["of", "on", "if_", "in_", "ff", "fn", "cf", "cn"]))
    return feats.select(
        "id", "is_f",
        _smoothed_rate(F.col("of"), F.col("on"), prior).alias("follows_women"),
        _smoothed_rate(F.col("if_"), F.col("in_"), prior).alias("followed_by_women"),
        _smoothed_rate(F.col("ff") - own, F.col("fn") - known, prior).alias("first_name_women"),
        _smoothed_rate(F.col("cf") - own, F.col("cn") - known, prior).alias("city_women"),
        F.log1p(F.col("on").cast("double")).alias("log_following"),
    )


SEX_FEATURES = ["follows_women", "followed_by_women", "first_name_women", "city_women", "log_following"]


def predict_missing_sex(graph: Graph, holdout: float = 0.2) -> tuple[DataFrame, dict]:
    """Fill in missing declared sex.  Returns ``(predictions, metrics)``.

    The vertex table needs ``name``, ``sex``, ``city`` and ``age``.  A user's sex is known
    when its trimmed, lower-cased value is ``f`` or ``m``; every other user gets a predicted
    value with the model's probability of ``f``.  ``metrics`` holds the held-out accuracy
    of the model and of always guessing the majority class.
    """
    norm = F.lower(F.trim(F.col("sex")))
    label = graph.vertices.where(norm.isin("f", "m")).select("id", F.when(norm == "f", 1.0).otherwise(0.0).alias("is_f"))
    feats = sex_features(graph, label)
    assembled = VectorAssembler(inputCols=SEX_FEATURES, outputCol="features").transform(feats)
    known = assembled.where(F.col("is_f").isNotNull())
    test_rows = _holdout(["id"], holdout)
    train, test = known.where(~test_rows), known.where(test_rows)
    prob = _fit(LogisticRegression(labelCol="is_f", featuresCol="features", maxIter=50, regParam=0.01), train,
                SEX_FEATURES)
    predicted = F.when(prob >= 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
    acc = test.agg(F.avg((predicted == F.col("is_f")).cast("double")).alias("a"),
                   F.avg("is_f").alias("p"), F.count(F.lit(1)).alias("n")).first()
    metrics = {"heldout_accuracy": acc["a"], "majority_accuracy": max(acc["p"] or 0.0, 1 - (acc["p"] or 0.0)),
               "heldout_rows": acc["n"]}
    unknown = feats.where(F.col("is_f").isNull())
    preds = unknown.select(
        "id", F.when(prob >= 0.5, F.lit("f")).otherwise(F.lit("m")).alias("predicted_sex"), prob.alias("probability_f"))
    declared = graph.vertices.select("id", F.col("sex").alias("declared_sex"))
    return declared.join(preds, "id", "inner"), metrics


# --- link prediction ------------------------------------------------------------------------

LINK_FEATURES = ["common", "log_common", "log_candidate_followers", "log_user_following", "follows_back"]


def link_features(links: DataFrame, hidden: DataFrame | None = None) -> DataFrame:
    """Candidate pairs ``(user_id, candidate)`` two steps apart and not linked, with features.

    ``links`` holds distinct ``(src, dst)`` pairs without self-loops.  Features: number of
    common intermediaries, the candidate's follower count, the user's following count and
    whether the candidate already follows the user.  ``label`` is 1 for the pairs of ``hidden``.
    """
    following = links.groupBy(F.col("src").alias("a")).agg(F.count(F.lit(1)).alias("user_out"))
    followers = links.groupBy(F.col("dst").alias("b")).agg(F.count(F.lit(1)).alias("cand_in"))

    def ends(a: str, b: str, of: DataFrame = links) -> DataFrame:
        """Pairs of a user and a candidate that carry what the features need of both."""
        pairs = of.select(F.col(a).alias("a"), F.col(b).alias("b")).join(following, "a").join(followers, "b")
        return pairs.select(F.struct("a", "user_out").alias("id"), F.struct("b", "cand_in").alias("to"))

    followed = keep(ends("src", "dst"), "followed")
    pairs = pairs_through(
        followed.select("id", F.col("to.b").alias("via")), followed.select(F.col("id.a").alias("via"), "to"),
        {"followed": followed, "back": ends("dst", "src"), "label": ends("src", "dst", links.where("false") if hidden is None else hidden)},
        lambda id, to: id["a"] != to["b"])
    return pairs.where("not followed").select(
        F.col("id.a").alias("user_id"), F.col("to.b").alias("candidate"), F.col("paths").cast("double").alias("common"),
        F.log1p(F.col("paths").cast("double")).alias("log_common"),
        F.log1p(F.col("to.cand_in").cast("double")).alias("log_candidate_followers"),
        F.log1p(F.col("id.user_out").cast("double")).alias("log_user_following"),
        F.col("back").cast("double").alias("follows_back"), F.col("label").cast("double").alias("label"))


def follow_link_prediction(graph: Graph, k: int = 10, hidden: float = 0.1) -> tuple[DataFrame, dict]:
    """Score not-yet-followed accounts two steps away; return each user's top ``k`` and metrics.

    Training hides about ``hidden`` of the distinct follow pairs (by hash), builds candidate
    features on the rest, and labels a candidate positive when it is a hidden pair.  The
    model then scores the candidates of the full graph.  ``metrics`` holds the area under
    the ROC curve on a held-out part of the training candidates.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    links = keep(graph.edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct(), "links")
    is_hidden = _holdout(["src", "dst"], hidden)
    # Millions of candidates share a few thousand sets of features; each set counts once, by its number of candidates.
    features = keep(
        link_features(links.where(~is_hidden), links.where(is_hidden))
        .withColumn("test", _holdout(["user_id", "candidate"], 0.2, salt=1))
        .groupBy(*LINK_FEATURES, "label", "test").agg(F.count(F.lit(1)).cast("double").alias("weight")), "link-features")
    train, weight = features.where("not test"), F.col("weight")
    # Scaled by the deviation over all candidates; the estimator's own scaling would take a weight for something else.
    deviations = train.agg(*[F.sqrt((F.sum(weight * F.col(c) ** 2) - F.sum(weight * F.col(c)) ** 2 / F.sum(weight)) / (F.sum(weight) - 1))
                             for c in LINK_FEATURES]).first()
    scaled = [F.col(c) / F.lit(deviation or 1.0) for c, deviation in zip(LINK_FEATURES, deviations)]
    data = VectorAssembler(inputCols=LINK_FEATURES, outputCol="features").transform(
        train.select("label", "weight", *[x.alias(c) for x, c in zip(scaled, LINK_FEATURES)]))
    prob = _fit(LogisticRegression(labelCol="label", featuresCol="features", weightCol="weight", maxIter=50, regParam=0.01,
                                   standardization=False), data, scaled)
    held_out = features.where("test").select("label", prob.alias("score"), "weight")
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score", weightCol="weight").evaluate(held_out)
    scored = link_features(links).select("user_id", "candidate", prob.alias("score"),
                                         F.col("common").cast("bigint").alias("common"))
    w = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("candidate"))
    top = scored.withColumn("position", F.row_number().over(w).cast("bigint")).where(F.col("position") <= k)
    return top.select("user_id", "position", "candidate", "score", "common"), {"auc": auc}

"""Learning jobs over profiles and follows: missing declared sex and likely future follows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import learning as ml
from .follow_graph import follow_edges_only, follow_graph


def predict_missing_sex_with_metrics(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict]:
    return ml.predict_missing_sex(follow_graph(spark, data_dir, ["name", "age", "sex", "city"]))


def predict_missing_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, declared_sex, predicted_sex, probability_f)`` for users without a usable sex."""
    return predict_missing_sex_with_metrics(spark, data_dir)[0]


def follow_link_prediction_with_metrics(spark: SparkSession, data_dir: str, k: int = 10) -> tuple[DataFrame, dict]:
    return ml.follow_link_prediction(follow_edges_only(spark, data_dir), k)


def follow_link_prediction(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``(user_id, position, candidate, score, common)``: each user's top ``k`` likely follows."""
    return follow_link_prediction_with_metrics(spark, data_dir, k)[0]

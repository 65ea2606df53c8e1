"""Deduplicate the score log of external models to one score per model, user and item."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmatch.functions.scores import is_finite, is_in_rating_range
from reelmatch.operators.ratings import RATING_KEY

# The production model, its candidate replacement, and the linear model used as the third blend component.
LIVE_MODEL = "live"
TRIAL_MODEL = "trial"
TREND_MODEL = "trend"


def get_latest_scores(score_log: DataFrame, model: str | None = None) -> DataFrame:
    """Return the latest finite prediction per model, user and item, optionally filtered to one model."""
    scores = score_log.filter(is_finite("prediction"))
    if model is not None:
        scores = scores.filter(F.col("model") == model)
    latest = [
        F.max_by(name, "score_id").alias(name) for name in ("rating", "prediction")
    ]
    return scores.groupBy("model", *RATING_KEY).agg(
        *latest, F.max("score_id").alias("score_id")
    )


def get_latest_rated_scores(
    score_log: DataFrame, model: str | None = None
) -> DataFrame:
    """Return the latest scores among rows logged with a valid rating, since only those can be evaluated."""
    return get_latest_scores(score_log.filter(is_in_rating_range()), model)

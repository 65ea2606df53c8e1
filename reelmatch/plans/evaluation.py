"""Jobs that evaluate external models' logged predictions and the train/test split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmatch.functions.scores import round_score
from reelmatch.operators import metrics, ranking
from reelmatch.operators.score_log import (
    LIVE_MODEL,
    TRIAL_MODEL,
    get_latest_rated_scores,
)
from reelmatch.operators.significance import bootstrap_rmse_diff_intervals
from reelmatch.operators.splits import count_by_cold_start_status
from reelmatch.plans.inputs import load_split, scan_current_ratings
from reelmatch.sources.tables import read_table


def score_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every logged model's RMSE and MSE, with and without rounding its predictions to one decimal."""
    score_log = read_table(spark, data_dir, "score_log")
    error_cols = [
        *metrics.error_columns(),
        *metrics.error_columns(round_score("prediction"), "rounded_"),
    ]
    errors_by_model = (
        get_latest_rated_scores(score_log)
        .groupBy("model")
        .agg(F.count("*").alias("n"), *error_cols)
    )
    return metrics.fill_missing_models(
        errors_by_model, score_log.select("model").distinct()
    )


def compare_models_common_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the logged models on only the ratings that all of them predicted, so their errors are comparable."""
    return metrics.errors_on_common_rows(
        get_latest_rated_scores(read_table(spark, data_dir, "score_log"))
    )


def model_gap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for the RMSE differences between logged models, bootstrapping over users."""
    return bootstrap_rmse_diff_intervals(
        get_latest_rated_scores(read_table(spark, data_dir, "score_log"))
    )


def predictions_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the live and trial models' predictions and label which is closer to the actual rating."""
    score_log = read_table(spark, data_dir, "score_log")
    return metrics.compare_predictions(
        get_latest_rated_scores(score_log, LIVE_MODEL),
        get_latest_rated_scores(score_log, TRIAL_MODEL),
        (LIVE_MODEL, TRIAL_MODEL),
    )


def errors_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error metrics by movie popularity band."""
    scores = get_latest_rated_scores(read_table(spark, data_dir, "score_log"))
    return metrics.errors_by_band(scores, scan_current_ratings(spark, data_dir))


def ranking_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked movies and the relevant movies (rated 4 or higher) for each model and user."""
    return ranking.ranked_and_relevant(
        get_latest_rated_scores(read_table(spark, data_dir, "score_log")), by=["model"]
    )


def mean_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean average precision over the full ranking (MAP) and the top ten (MAP@10)."""
    return ranking.mean_average_precision(
        get_latest_rated_scores(read_table(spark, data_dir, "score_log")), by=["model"]
    )


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test ratings that cannot be scored because their user or movie is missing from the training set."""
    _, train, test = load_split(spark, data_dir)
    return count_by_cold_start_status(train, test)

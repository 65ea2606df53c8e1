"""Jobs for the linear regression, mean baseline and bias models."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from reelmatch.operators.baselines import RatingMeans, fit_biases
from reelmatch.operators.linear import (
    assemble_features,
    fit_linear,
    regression_scorecard,
)
from reelmatch.operators.splits import REGRESSION_SEED, split_label
from reelmatch.plans.inputs import (
    load_current_ratings,
    load_split,
    scan_current_ratings,
)
from reelmatch.sources.stored import overwrite_table
from reelmatch.sources.tables import resolve_output_folder


def regression_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assemble user and item ids into feature vectors, so that any MLlib regressor can use the regression split.

    Writes `regression_features`, partitioned by `side`, and returns it with the vectors converted to arrays.
    """
    features_df = assemble_features(scan_current_ratings(spark, data_dir).drop("ts"))
    path = f"{resolve_output_folder(spark, output, 'regression_features')}/regression_features"
    stored_df = overwrite_table(
        features_df.withColumn("side", split_label(REGRESSION_SEED)),
        path,
        partition_by=("side",),
    )
    return stored_df.withColumn("features", vector_to_array("features"))


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the rating on the raw user and item ids, and report the coefficients and held-out errors."""
    _, train_df, test_df = load_split(spark, data_dir, REGRESSION_SEED)
    return regression_scorecard(fit_linear(train_df), test_df)


def linear_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the held-out ratings with the regression on raw user and item ids."""
    _, train_df, test_df = load_split(spark, data_dir, REGRESSION_SEED)
    return fit_linear(train_df).predict(test_df)


def linear_fit_on_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the rating on the user and movie mean ratings, which are far more predictive than the raw ids."""
    _, train_df, test_df = load_split(spark, data_dir, REGRESSION_SEED)
    means = RatingMeans(train_df)
    model = fit_linear(means.as_features(train_df), ["user_mean", "item_mean"])
    return regression_scorecard(model, means.as_features(test_df), digits=None)


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out ratings from user and movie means, as a baseline for the trained models."""
    _, train_df, test_df = load_split(spark, data_dir)
    return RatingMeans(train_df).predict(test_df)


def rating_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and item bias terms to the current ratings."""
    return fit_biases(load_current_ratings(spark, data_dir))

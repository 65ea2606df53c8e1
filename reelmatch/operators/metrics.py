"""Error metrics for rating predictions.

Inputs have `rating` and `prediction` columns. An empty input gives `n` = 0 and null metrics.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmatch.functions.scores import floor_power_of_ten, squared_error
from reelmatch.operators.popularity import item_totals
from reelmatch.operators.ratings import RATING_KEY
from reelmatch.sources.literals import literal_frame

# Absolute errors that differ by less than this tolerance count as a tie.
TIE_MARGIN = 1e-6


def mse(prediction: Column | str = "prediction") -> Column:
    return F.avg(squared_error(prediction))


def rmse(prediction: Column | str = "prediction") -> Column:
    return F.sqrt(mse(prediction))


def error_columns(
    prediction: Column | str = "prediction", prefix: str = ""
) -> list[Column]:
    """Return the `rmse` and `mse` aggregate expressions, which Spark computes from a single running sum."""
    return [
        rmse(prediction).alias(f"{prefix}rmse"),
        mse(prediction).alias(f"{prefix}mse"),
    ]


def prediction_errors(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `n`, `rmse` and `mse`, overall or per group."""
    return predictions.groupBy(*group_cols).agg(
        F.count("*").alias("n"), *error_columns()
    )


def fill_missing_models(metrics: DataFrame, models: DataFrame) -> DataFrame:
    """Add a row with `n` = 0 and null metrics for each model in `models` that is missing from `metrics`."""
    return models.join(metrics, "model", "left").fillna(0, ["n"])


def errors_on_common_rows(
    scores: DataFrame, models: DataFrame | None = None
) -> DataFrame:
    """Compute per-model metrics on the user-item keys scored by all models. Assumes keys are unique per model."""
    models = scores.select("model").distinct() if models is None else models
    with_model_count = scores.withColumn(
        "n_scorers", F.count("*").over(Window.partitionBy(*RATING_KEY))
    )
    common_scores = with_model_count.filter(
        F.col("n_scorers") == models.agg(F.count("*")).scalar()
    )
    return fill_missing_models(prediction_errors(common_scores, ["model"]), models)


def compare_models(
    predictions_by_model: Mapping[str, DataFrame], common_rows: bool = False
) -> DataFrame:
    """Return one row of error metrics per model. With `common_rows`, evaluate only the keys scored by all models."""
    labelled = [
        predictions.select(
            F.lit(name).alias("model"), *RATING_KEY, "rating", "prediction"
        )
        for name, predictions in predictions_by_model.items()
    ]
    scores = reduce(DataFrame.unionByName, labelled)
    models = literal_frame(
        scores.sparkSession, [(name,) for name in predictions_by_model], "model string"
    )
    if common_rows:
        return errors_on_common_rows(scores, models)
    return fill_missing_models(prediction_errors(scores, ["model"]), models)


def join_predictions(
    left: DataFrame, right: DataFrame, output_col: str, how: str = "inner"
) -> DataFrame:
    """Join the predictions of `right` to `left` on user and item, as column `output_col`."""
    return left.join(
        right.select(*RATING_KEY, F.col("prediction").alias(output_col)),
        RATING_KEY,
        how,
    )


def compare_predictions(
    left: DataFrame, right: DataFrame, model_names: tuple[str, str]
) -> DataFrame:
    """Join two models' predictions on their shared keys and label which is `closer` to the rating in `left`."""
    prediction_cols = [f"{name}_prediction" for name in model_names]
    joined = join_predictions(
        left.withColumnRenamed("prediction", prediction_cols[0]),
        right,
        prediction_cols[1],
    )
    left_error, right_error = (
        F.abs(F.col("rating") - F.col(column)) for column in prediction_cols
    )
    closer_model = (
        F.when(F.abs(left_error - right_error) < TIE_MARGIN, "tie")
        .when(left_error < right_error, model_names[0])
        .otherwise(model_names[1])
    )
    return joined.select(
        *RATING_KEY, "rating", *prediction_cols, closer_model.alias("closer")
    )


def errors_by_band(scores: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute per-model metrics by popularity `band`: the item's rating count, rounded down to a power of ten.

    Both inputs are pre-aggregated by item, so hot items cannot skew the join.
    """
    per_item = scores.groupBy("model", "item_id").agg(
        F.count("*").alias("n"), F.sum(squared_error()).alias("error")
    )
    with_popularity = per_item.join(item_totals(ratings), "item_id", "left")
    band_mse = F.sum("error") / F.sum("n")
    return with_popularity.groupBy(
        "model", floor_power_of_ten("n_ratings").alias("band")
    ).agg(
        F.sum("n").alias("n"),
        F.count("*").alias("n_items"),
        F.sqrt(band_mse).alias("rmse"),
        band_mse.alias("mse"),
    )

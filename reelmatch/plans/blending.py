"""Jobs that blend a model's predictions with item similarity and linear regression."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmatch.functions.scores import round_score
from reelmatch.operators import hybrid
from reelmatch.operators.als import fit_als
from reelmatch.operators.baselines import RatingMeans
from reelmatch.operators.linear import fit_linear
from reelmatch.operators.metrics import compare_models, join_predictions
from reelmatch.operators.neighborhood import predict_from_neighbors, seed_titles
from reelmatch.operators.score_log import (
    LIVE_MODEL,
    TREND_MODEL,
    get_latest_scores,
    get_latest_rated_scores,
)
from reelmatch.operators.similarity import sample_edges, compute_strong_pairs
from reelmatch.operators.splits import REGRESSION_SEED, Split, is_held_out
from reelmatch.plans.inputs import load_strong_pairs, load_split
from reelmatch.scaling.concurrency import side_by_side
from reelmatch.scaling.scratch import materialize
from reelmatch.sources.stored import overwrite_table
from reelmatch.sources.tables import resolve_output_folder, read_table


def _write_blend_outputs(blended: DataFrame, folder: str) -> DataFrame:
    """Write the blend to `predictions`, and the hybrid and ALS error metrics on those same rows to `errors`."""
    predictions = overwrite_table(
        blended.withColumnRenamed("model_prediction", "als_prediction"),
        f"{folder}/predictions",
    )
    als_predictions = predictions.withColumn("prediction", predictions.als_prediction)
    overwrite_table(
        compare_models({"als": als_predictions, "hybrid": predictions}),
        f"{folder}/errors",
    )
    return predictions


def _round_predictions(scores: DataFrame) -> DataFrame:
    return scores.withColumn("prediction", round_score("prediction"))


def _predict_linear_holdout(split: Split) -> DataFrame:
    """Fit the regression on its own split and predict the ratings that both splits hold out."""
    held_out = is_held_out(REGRESSION_SEED)
    return fit_linear(split.ratings.filter(~held_out)).predict(
        split.test.filter(held_out)
    )


def _build_blend_inputs(
    spark: SparkSession, data_dir: str, *further: Callable[[Split], DataFrame]
) -> list[DataFrame]:
    """Concurrently compute the ALS test predictions, the sampled strong pairs and any extra inputs in `further`."""
    split = load_split(spark, data_dir)
    return side_by_side(
        spark,
        lambda: fit_als(split.train).predict(split.test),
        lambda: materialize(
            sample_edges(load_strong_pairs(spark, data_dir, split.ratings))
        ),
        *[partial(build_input, split) for build_input in further],
    )


def hybrid_two_way(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Blend the ALS test predictions with each movie's highest cosine similarity in the sampled strong pairs.

    Similarity is computed over all ratings, including the test set; `hybrid_leak_free` avoids this leakage.
    Writes the `predictions` and `errors` tables.
    """
    blended = hybrid.two_way(*_build_blend_inputs(spark, data_dir))
    return _write_blend_outputs(
        blended, resolve_output_folder(spark, output, "hybrid_two_way")
    )


def hybrid_three_way(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Blend ALS, item similarity and regression on the ratings held out from both models.

    Writes the `predictions` and `errors` tables.
    """
    blended = hybrid.three_way(
        *_build_blend_inputs(spark, data_dir, _predict_linear_holdout)
    )
    return _write_blend_outputs(
        blended, resolve_output_folder(spark, output, "hybrid_three_way")
    )


def hybrid_leak_free(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate the two-way blend without leakage, using all strong pairs from the training set in both directions.

    Writes the `predictions` and `errors` tables.
    """
    _, train, test = load_split(spark, data_dir)
    model, edges = side_by_side(
        spark, lambda: fit_als(train), lambda: materialize(compute_strong_pairs(train))
    )
    blended = hybrid.two_way(model.predict(test), edges, direction="both")
    return _write_blend_outputs(
        blended, resolve_output_folder(spark, output, "hybrid_leak_free")
    )


def hybrid_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit once and compare all ten weight combinations of the two hybrids; two-way rows have a null `w_linear`."""
    als_predictions, edges, linear_predictions = _build_blend_inputs(
        spark, data_dir, _predict_linear_holdout
    )
    two_way_components = materialize(hybrid.blend_parts(als_predictions, edges))
    three_way_components = join_predictions(
        two_way_components, linear_predictions, "linear_prediction"
    )
    two_way_metrics = hybrid.weight_sweep(two_way_components, hybrid.TWO_WAY_GRID)
    return hybrid.weight_sweep(three_way_components, hybrid.THREE_WAY_GRID).unionByName(
        two_way_metrics, allowMissingColumns=True
    )


def compare_trained_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every model type on the same training set and compare them on the test rows that all of them score."""
    _, train, test = load_split(spark, data_dir)
    edges = materialize(compute_strong_pairs(train))
    als_predictions = materialize(fit_als(train).predict(test))
    linear_predictions = fit_linear(train).predict(test)
    predictions = {
        "means": RatingMeans(train).predict(test),
        "regression": linear_predictions,
        "neighbors": _round_predictions(predict_from_neighbors(train, test, edges)),
        "als": als_predictions,
        "hybrid_two_way": hybrid.two_way(als_predictions, edges, direction="both"),
        "hybrid_three_way": hybrid.three_way(
            als_predictions, edges, linear_predictions, direction="both"
        ),
    }
    return compare_models(predictions, common_rows=True)


def blend_logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both blends to the live model's logged scores; the three-way blend also requires a trend score."""
    score_log = read_table(spark, data_dir, "score_log")
    components = hybrid.blend_parts(
        _round_predictions(get_latest_scores(score_log, LIVE_MODEL)),
        load_strong_pairs(spark, data_dir),
    )
    components = join_predictions(
        components,
        _round_predictions(get_latest_scores(score_log, TREND_MODEL)),
        "linear_prediction",
        "left",
    )
    return components.select(
        "user_id",
        "item_id",
        "best_cosine",
        hybrid.blend(hybrid.TWO_WAY_WEIGHTS).alias("two_way"),
        hybrid.blend(hybrid.THREE_WAY_WEIGHTS).alias("three_way"),
    )


def weight_sweep_two_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for four weight combinations of the live score and item similarity."""
    live_scores = _round_predictions(
        get_latest_rated_scores(read_table(spark, data_dir, "score_log"), LIVE_MODEL)
    )
    return hybrid.weight_sweep(
        hybrid.blend_parts(live_scores, load_strong_pairs(spark, data_dir)),
        hybrid.TWO_WAY_GRID,
    )


def weight_sweep_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for six weight combinations of the live score, item similarity and the trend score."""
    score_log = read_table(spark, data_dir, "score_log")
    live_scores, trend_scores = (
        _round_predictions(get_latest_rated_scores(score_log, model))
        for model in (LIVE_MODEL, TREND_MODEL)
    )
    components = hybrid.blend_parts(
        live_scores, load_strong_pairs(spark, data_dir), trend_scores
    )
    return hybrid.weight_sweep(components, hybrid.THREE_WAY_GRID)


def learned_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the three blend weights by least squares instead of tuning them manually."""
    score_log = read_table(spark, data_dir, "score_log")
    live_scores, trend_scores = (
        get_latest_rated_scores(score_log, model) for model in (LIVE_MODEL, TREND_MODEL)
    )
    return hybrid.learn_weights(
        hybrid.blend_parts(
            live_scores, load_strong_pairs(spark, data_dir), trend_scores
        )
    )


def best_score_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten titles among those the live model scored, ranked by nearest-neighbour similarity."""
    live_scores = get_latest_rated_scores(
        read_table(spark, data_dir, "score_log"), LIVE_MODEL
    )
    return seed_titles(
        live_scores,
        load_strong_pairs(spark, data_dir),
        read_table(spark, data_dir, "movies"),
    )

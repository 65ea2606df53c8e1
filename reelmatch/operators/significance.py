"""Statistical significance of the difference between two models' errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmatch.functions.hashing import poisson_hash
from reelmatch.functions.scores import squared_error
from reelmatch.operators.ratings import RATING_KEY
from reelmatch.scaling.limits import estimate_task_count
from reelmatch.scaling.scratch import materialize

MODEL_PAIR = ["model_a", "model_b"]


def _rmse_difference(weight: Column) -> Column:
    rmses = [
        F.sqrt(F.try_divide(F.sum(weight * F.col(name)), F.sum(weight * F.col("n"))))
        for name in ("a", "b")
    ]
    return (rmses[0] - rmses[1]).alias("rmse_gap")


def bootstrap_rmse_diff_intervals(
    scores: DataFrame,
    confidence: float = 0.95,
    n_resamples: int = 1000,
    min_users: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Compute each model pair's RMSE difference on shared keys, with a confidence interval bootstrapped over users.

    Uses the Poisson bootstrap: each resample gives every user a hash-derived Poisson(1) weight, so all resamples
    are weighted sums over one table of per-user errors. The interval is null with fewer than `min_users` users.
    """
    errors_by_key = scores.groupBy(*RATING_KEY).agg(
        F.collect_list(F.struct("model", squared_error().alias("error")))
    )
    paired = errors_by_key.toDF(*RATING_KEY, "all").select(
        "user_id", *[F.explode("all").alias(side) for side in "ab"]
    )
    paired = paired.filter(F.col("a.model") < F.col("b.model"))
    user_errors = paired.groupBy(
        F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b"), "user_id"
    )
    user_errors = materialize(
        user_errors.agg(
            F.count("*").alias("n"),
            *[F.sum(f"{side}.error").alias(side) for side in "ab"],
        )
    )
    observed = user_errors.groupBy(*MODEL_PAIR).agg(
        F.sum("n").alias("n"), F.count("*").alias("n_users"), _rmse_difference(F.lit(1))
    )

    repartitioned = user_errors.repartition(
        estimate_task_count(
            user_errors.sparkSession, user_errors.count() * n_resamples / 10
        ),
        "user_id",
    )
    resamples = repartitioned.withColumn(
        "resample", F.explode(F.sequence(F.lit(1), F.lit(n_resamples)))
    )
    resamples = resamples.withColumn(
        "times", poisson_hash(F.xxhash64("user_id", "resample"), seed)
    )
    rmse_diffs = resamples.groupBy(*MODEL_PAIR, "resample").agg(
        _rmse_difference(F.col("times"))
    )
    quantiles = {"gap_low": (1 - confidence) / 2, "gap_high": (1 + confidence) / 2}
    bounds = rmse_diffs.groupBy(*MODEL_PAIR).agg(
        *[F.percentile("rmse_gap", q).alias(name) for name, q in quantiles.items()]
    )
    masked_bounds = {
        name: F.when(F.col("n_users") >= min_users, F.col(name)) for name in quantiles
    }
    return observed.join(bounds, MODEL_PAIR).withColumns(masked_bounds)

"""Baseline models built from user and item averages, which the trained models should outperform."""

from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmatch.functions.scores import round_score
from reelmatch.operators.als import DEFAULT_SWEEPS, union_sides
from reelmatch.operators.ratings import RATING_KEY
from reelmatch.scaling.joins import join_lookup
from reelmatch.scaling.limits import fits_broadcast, estimate_task_count
from reelmatch.scaling.scratch import cached, materialize


class RatingMeans:
    """Per-user, per-item and global means of the training ratings."""

    def __init__(self, train: DataFrame):
        self.users = materialize(
            train.groupBy("user_id").agg(F.avg("rating").alias("user_mean"))
        )
        totals = materialize(
            train.groupBy("item_id").agg(
                F.sum("rating").alias("total"), F.count("*").alias("n")
            )
        )
        self.items = totals.select(
            "item_id", (F.col("total") / F.col("n")).alias("item_mean")
        )
        self.overall = F.lit(totals.agg(F.sum("total") / F.sum("n")).first()[0]).cast(
            "double"
        )

    def as_features(self, df: DataFrame) -> DataFrame:
        """Add `user_mean` and `item_mean`, falling back to the global mean for ids not seen in training."""
        means = {
            name: F.coalesce(name, self.overall) for name in ("user_mean", "item_mean")
        }
        return self._join(df, "left").withColumns(means)

    def predict(self, df: DataFrame, digits: int | None = 1) -> DataFrame:
        """Predict user mean + item mean - global mean, dropping rows with an id not seen in training."""
        prediction = round_score(
            F.col("user_mean") + F.col("item_mean") - self.overall, digits
        )
        return self._join(df, "inner").select(
            *df.columns, prediction.alias("prediction")
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return join_lookup(
            join_lookup(df, self.users, "user_id", how), self.items, "item_id", how
        )


def fit_biases(
    ratings: DataFrame, reg_param: float = 0.1, sweeps: int = DEFAULT_SWEEPS
) -> DataFrame:
    """Fit user and item biases, returning (side, id, n_ratings, adjusted_mean).

    Each sweep sets the item biases, then the user biases, to the regularized mean residual after subtracting the
    global mean and the other side's biases. If the item biases can be broadcast, which also bounds the size of each
    user's history, the ratings are partitioned by user once and are not shuffled again.
    """
    n_ratings, global_mean = ratings.agg(
        F.count("*"), F.coalesce(F.avg("rating"), F.lit(0.0))
    ).first()
    centred = ratings.select(
        *RATING_KEY, (F.col("rating") - global_mean).alias("offset")
    )

    def compute_biases(df, key):
        bias = F.sum(F.col("offset") - F.col("bias")) / ((1 + reg_param) * F.count("*"))
        return df.groupBy(key).agg(F.count("*").alias("n_ratings"), bias.alias("bias"))

    items = materialize(
        compute_biases(centred.withColumn("bias", F.lit(0.0)), "item_id")
    )
    can_broadcast = fits_broadcast(items)
    n_tasks = estimate_task_count(ratings.sparkSession, n_ratings)
    with (
        cached(centred.repartition(n_tasks, "user_id"))
        if can_broadcast
        else nullcontext(centred)
    ) as df:

        def compute_user_biases(items):
            joined = (
                df.join(F.broadcast(items), "item_id")
                if can_broadcast
                else join_lookup(df, items, "item_id")
            )
            return compute_biases(joined, "user_id")

        def compute_item_biases(users):
            if can_broadcast:
                return compute_biases(
                    df.join(users.hint("shuffle_hash"), "user_id"), "item_id"
                )
            return compute_biases(
                join_lookup(df, materialize(users), "user_id"), "item_id"
            )

        for _ in range(sweeps - 1):
            items = materialize(compute_item_biases(compute_user_biases(items)))
        users = materialize(compute_user_biases(items))
    return (
        union_sides(users, items)
        .withColumn("adjusted_mean", F.col("bias") + global_mean)
        .drop("bias")
    )

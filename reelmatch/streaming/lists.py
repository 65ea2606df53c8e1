"""Recommendation lists maintained from a score stream, and attribution of ratings to list impressions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmatch.operators.lists import (
    first_answers,
    flatten_lists,
    nest_recommendations,
    shown_items,
    top_k_per_user,
)
from reelmatch.operators.ratings import RATING_KEY, filter_valid_ratings
from reelmatch.operators.score_log import LIVE_MODEL, get_latest_scores
from reelmatch.scaling.scratch import cached, materialize
from reelmatch.sources.merged import MergeOnReadTable, merge_by_latest


class PublishedLists:
    """Stores one ranked list per user. Publishing a list overwrites the user's entire previous list."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "user_id long, batch long, recommendations array<struct<item_id: long, score: double>>"
        self._lists = MergeOnReadTable(
            spark,
            f"{folder}/lists",
            schema,
            merge_by_latest(["user_id"], ["batch"]),
            "user_id",
        )

    def publish(self, users: DataFrame, ranked: DataFrame, batch_id: int) -> None:
        """Upsert lists for `users` from (user_id, rank, item_id, score) rows, clearing those of users with no rows."""
        lists = users.select("user_id").join(
            nest_recommendations(ranked, ["item_id", "score"]), "user_id", "left"
        )
        self._lists.apply(batch_id, lists.withColumn("batch", F.lit(batch_id)))

    def current(self, before: int | None = None) -> DataFrame:
        return flatten_lists(self._lists.read(before).drop("batch"))


class IncrementalTopScores:
    """Maintains each user's top `k` items for one model.

    All scores are retained, because a score update can move any item back into the top `k`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, model: str = LIVE_MODEL, k: int = 10
    ):
        self._model = model
        self._k = k
        schema = "user_id long, item_id long, score double, score_id long"
        self._scores = MergeOnReadTable(
            spark,
            f"{folder}/scores",
            schema,
            merge_by_latest(RATING_KEY, ["score_id"]),
            "user_id",
        )
        self._lists = PublishedLists(spark, folder)

    def update(self, score_log: DataFrame, batch_id: int) -> None:
        self._scores.apply(
            batch_id,
            get_latest_scores(score_log, self._model).withColumnRenamed(
                "prediction", "score"
            ),
        )
        users = materialize(
            score_log.filter(F.col("model") == self._model).select("user_id").distinct()
        )
        self._lists.publish(
            users,
            top_k_per_user(self._scores.read(only=users), "score", self._k),
            batch_id,
        )

    def current(self) -> DataFrame:
        return self._lists.current().withColumnRenamed("score", "prediction")


class ListFeedback:
    """Matches impressions to ratings the user gave within a day. A list and its rating may arrive in either order."""

    def __init__(self, spark: SparkSession, folder: str):
        self._shown = MergeOnReadTable(
            spark,
            f"{folder}/shown_items",
            "list_id long, user_id long, shown_ts long, item_id long, rank int",
            DataFrame.distinct,
            "user_id",
        )
        self._ratings = MergeOnReadTable(
            spark,
            f"{folder}/rating_times",
            "user_id long, item_id long, ts long, rating double",
            merge_by_latest([*RATING_KEY, "ts"], ["rating"]),
            "user_id",
        )
        self._matches = MergeOnReadTable(
            spark,
            f"{folder}/matches",
            "list_id long, item_id long, user_id long, rank int, rating double, delay_seconds long, batch long",
            merge_by_latest(["list_id", "item_id"], ["batch"]),
            "list_id",
        )

    @staticmethod
    def combine(shown_lists: DataFrame, ratings: DataFrame) -> DataFrame:
        """Union shown lists and ratings into the input stream for `update`. Rating rows have a null `list_id`."""
        valid_ratings = filter_valid_ratings(ratings).filter(F.col("ts").isNotNull())
        return shown_lists.filter(F.col("user_id").isNotNull()).unionByName(
            valid_ratings, allowMissingColumns=True
        )

    def update(self, events: DataFrame, batch_id: int) -> None:
        is_rating = F.col("list_id").isNull()
        new_ratings = (
            events.filter(is_rating)
            .groupBy(*RATING_KEY, "ts")
            .agg(F.max("rating").alias("rating"))
        )
        with cached(shown_items(events.filter(~is_rating))) as new_impressions:
            self._shown.apply(batch_id, new_impressions)
            self._ratings.apply(batch_id, new_ratings)
            affected_keys = new_impressions.select(*RATING_KEY).union(
                events.filter(is_rating).select(*RATING_KEY)
            )
            impressions = materialize(
                self._shown.read(
                    only=materialize(affected_keys.distinct()) if batch_id else None
                )
            )
        ratings = self._ratings.read(only=impressions.select(*RATING_KEY).distinct())
        self._matches.apply(
            batch_id,
            first_answers(impressions, ratings).withColumn("batch", F.lit(batch_id)),
        )

    def current(self) -> DataFrame:
        return self._matches.read().drop("batch")

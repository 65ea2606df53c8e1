"""A matrix factorization model that is updated incrementally from the rating feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmatch.operators.least_squares import (
    DEFAULT_SETTING,
    EQUATIONS_SCHEMA,
    AlsParams,
    Solver,
)
from reelmatch.operators.lists import top_k_per_user
from reelmatch.operators.ratings import RATING_KEY
from reelmatch.operators.splits import get_distinct_keys
from reelmatch.operators.vectors import recommend_top_items
from reelmatch.scaling.joins import join_lookup
from reelmatch.scaling.scratch import materialize
from reelmatch.sources.merged import MergeOnReadTable, merge_by_latest
from reelmatch.streaming.lists import PublishedLists
from reelmatch.streaming.ratings import IncrementalRatings


class _IncrementalVectors:
    """Stores user or item factor vectors. A vector is removed once all ratings for its id are deleted."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self._key = key
        schema = f"{key} long, features array<double>, step long"
        self._table = MergeOnReadTable(
            spark, path, schema, merge_by_latest([key], ["step"]), key
        )

    def write(self, ids: DataFrame, vectors: DataFrame, step: int) -> None:
        updates = ids.select(self._key).join(
            vectors.select(self._key, "features"), self._key, "left"
        )
        self._table.apply(step, updates.withColumn("step", F.lit(step)))

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        return (
            self._table.read(before, only)
            .filter(F.col("features").isNotNull())
            .drop("step")
        )


class IncrementalFactorModel:
    """Runs one alternating least squares (ALS) iteration per batch, over the affected users and items only.

    Each user in a batch is re-solved from their full rating history. Item normal equations are stored as running
    sums, so replacing those users' old contributions with their new ones gives the exact new vector of each item
    they rated, without reading any other user's ratings. After every batch, each published list contains exactly
    the user's top unrated items according to the stored vectors.

    Step 0 of the tables is the initial model, and batch n is step n + 1.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        params: AlsParams = DEFAULT_SETTING,
        k: int = 10,
    ):
        self._solver = Solver([params])
        self._k = k
        self.ratings = IncrementalRatings(spark, folder)
        self.users = _IncrementalVectors(spark, f"{folder}/user_vectors", "user_id")
        self.items = _IncrementalVectors(spark, f"{folder}/item_vectors", "item_id")
        self._equations = MergeOnReadTable(
            spark, f"{folder}/item_equations", EQUATIONS_SCHEMA, self._solver.add, "id"
        )
        self._lists = PublishedLists(spark, folder)

    def start_from(
        self, ratings: DataFrame, users: DataFrame, items: DataFrame
    ) -> None:
        """Initialize the state from the current ratings and a saved model. No-op if already initialized."""
        if self._equations.has_batch(0):
            return
        self.ratings.start_from(ratings)
        self.users.write(users, users, 0)
        self.items.write(items, items, 0)
        contributions = self._solver.shares(
            self.ratings.current(), self.users.read(), "item_id"
        )
        self._equations.apply(0, self._solver.add(contributions))

    def update(self, feed: DataFrame, batch_id: int) -> None:
        step = batch_id + 1
        histories = materialize(self.ratings.advance(feed, step, ["user_id"]))
        user_ids, item_ids = (
            materialize(get_distinct_keys(histories, key)) for key in RATING_KEY
        )
        old_ratings, new_ratings = (
            histories.select(*RATING_KEY, F.col(rating_col).alias("rating")).dropna()
            for rating_col in ("old_rating", "new_rating")
        )

        old_users = self.users.read(before=step, only=user_ids)
        new_users = materialize(
            self._solver.solve_users(new_ratings, self.items.read(before=step))
        )
        self.users.write(user_ids, new_users, step)

        retractions = self._solver.shares(old_ratings, old_users, "item_id", sign=-1)
        self._equations.apply(
            step,
            retractions.union(self._solver.shares(new_ratings, new_users, "item_id")),
        )
        equations = self._equations.unmerged(only=item_ids.toDF("id"))
        self.items.write(item_ids, self._solver.solve(equations, "item_id"), step)
        self._relist(user_ids, item_ids, batch_id)

    def _relist(
        self, changed_users: DataFrame, changed_items: DataFrame, batch_id: int
    ) -> None:
        """Refresh the published recommendation lists.

        The full catalog is scored for users who changed, have no list, or whose list contains a changed item.
        Any other list still outranks all unchanged items, so only the changed items are scored and merged into it.
        """
        users = materialize(self.users.read())
        items = materialize(self.items.read())
        previous_lists = materialize(self._lists.current(before=batch_id))

        def get_users_with_changed_items(lists: DataFrame) -> DataFrame:
            return join_lookup(lists, changed_items, "item_id", "semi").select(
                "user_id"
            )

        stale_ids = materialize(
            get_users_with_changed_items(previous_lists).union(changed_users).distinct()
        )
        reusable_lists = join_lookup(previous_lists, stale_ids, "user_id", "anti")
        reusable_ids = materialize(
            reusable_lists.filter(F.col("rank") == 1).select("user_id")
        )
        users_to_rescore = materialize(
            join_lookup(users, reusable_ids, "user_id", "anti")
        )
        refresh_ids = users_to_rescore.select("user_id")
        # When most users are rescored, filtering to their ratings would shuffle more than reading all rated keys.
        seen = (
            self.ratings.rated_keys()
            if refresh_ids.count() > reusable_ids.count()
            else self.ratings.current(only=refresh_ids)
        )
        ranked = recommend_top_items(
            users_to_rescore, items, self._solver.width, self._k, exclude=seen
        )

        if not reusable_ids.isEmpty():
            other_users = join_lookup(users, reusable_ids, "user_id", "semi")
            changed_vectors = self.items.read(only=changed_items)
            rated = self.ratings.of_items(changed_items)
            candidates = recommend_top_items(
                other_users,
                materialize(changed_vectors),
                self._solver.width,
                self._k,
                exclude=rated,
            )
            merged = materialize(
                top_k_per_user(reusable_lists.unionByName(candidates), "score", self._k)
            )
            improved_ids = materialize(get_users_with_changed_items(merged).distinct())
            ranked = ranked.unionByName(
                join_lookup(merged, improved_ids, "user_id", "semi")
            )
            refresh_ids = refresh_ids.union(improved_ids)
        self._lists.publish(stale_ids.union(refresh_ids).distinct(), ranked, batch_id)

    def current(self) -> DataFrame:
        """Return the published lists as (user_id, rank, item_id, score)."""
        return self._lists.current()

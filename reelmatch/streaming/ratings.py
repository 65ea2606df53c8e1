"""Current ratings, title popularity and item similarity, maintained incrementally from the live feed."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmatch.operators.changes import (
    EVENT_ORDER,
    item_total_changes,
    rating_transitions,
    winning_events,
)
from reelmatch.operators.pairs import (
    MOMENTS_SCHEMA,
    PAIR_KEY,
    add_moments,
    compute_moment_deltas,
    pair_moments,
)
from reelmatch.operators.popularity import title_totals
from reelmatch.operators.ratings import RATING_KEY
from reelmatch.operators.similarity import (
    MIN_RATERS,
    compute_cosine_scores,
    diff_strong_pairs,
)
from reelmatch.scaling.joins import join_lookup, split_by_bloom_filter, bloom_anti_join
from reelmatch.scaling.limits import MAX_ROWS_PER_TASK
from reelmatch.scaling.scratch import materialize, materialize_if_shuffled
from reelmatch.sources.merged import MergeOnReadTable, merge_by_sum, merge_by_latest

# Estimated number of stored ratings read per event when loading user histories.
RATINGS_PER_EVENT = 8


class IncrementalRatings:
    """Stores the latest event per user and item. Deletes are kept as tombstones so older ratings cannot reappear."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "user_id long, item_id long, rating double, ts long, event_id long"
        merge_events = merge_by_latest(RATING_KEY, EVENT_ORDER)
        self.winners = MergeOnReadTable(
            spark, f"{folder}/winning_events", schema, merge_events, "user_id"
        )

    def start_from(self, ratings: DataFrame) -> None:
        """Load a snapshot of current ratings as batch 0. An event with the same timestamp takes precedence."""
        self.winners.start_from(
            ratings.withColumn("event_id", F.lit(None).cast("long"))
        )

    def update(self, feed: DataFrame, batch_id: int) -> None:
        self.winners.apply(batch_id, winning_events(feed))

    def advance(
        self, feed: DataFrame, batch_id: int, scope_cols: list[str]
    ) -> DataFrame:
        """Apply a batch like `update`, and return `rating_transitions` for keys matching an event on `scope_cols`."""
        latest_events = materialize(winning_events(feed))
        self.winners.apply(batch_id, latest_events)
        stored = self.winners.read(
            before=batch_id, only=latest_events.select(*scope_cols).distinct()
        )
        if (
            scope_cols == RATING_KEY
            or latest_events.count() * RATINGS_PER_EVENT
            <= MAX_ROWS_PER_TASK.of(feed.sparkSession)
        ):
            return rating_transitions(stored, latest_events)
        # Most history rows match no event, so they can bypass the join and its shuffle.
        maybe_matched, unmatched = split_by_bloom_filter(
            materialize_if_shuffled(stored), latest_events, RATING_KEY
        )
        unchanged = unmatched.filter(F.col("rating").isNotNull()).select(
            *RATING_KEY, "rating", "rating"
        )
        return rating_transitions(maybe_matched, latest_events).union(unchanged)

    def current(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the current ratings, optionally filtered to the keys in `only`."""
        return self.winners.read(before, only).filter(F.col("rating").isNotNull())

    def rated_keys(self) -> DataFrame:
        """Return every (user_id, item_id) with a current rating, possibly with duplicates.

        Only keys that have a delete event need to be merged.
        """
        events = self.winners.unmerged()
        is_delete = F.col("rating").isNull()
        tombstone_keys = materialize(
            events.filter(is_delete).select(*RATING_KEY).distinct()
        )
        deleted_keys = materialize(
            self.winners.read(only=tombstone_keys).filter(is_delete).select(*RATING_KEY)
        )
        return bloom_anti_join(
            events.filter(~is_delete).select(*RATING_KEY), deleted_keys, RATING_KEY
        )

    def of_items(self, items: DataFrame) -> DataFrame:
        """Return the current ratings of `items`, filtering before any shuffle."""
        events = join_lookup(self.winners.unmerged(), items, "item_id", "semi")
        return merge_by_latest(RATING_KEY, EVENT_ORDER)(events).filter(
            F.col("rating").isNotNull()
        )


class IncrementalTitlePopularity:
    """Maintains the rating count and mean per title. An updated rating counts once, with its new value."""

    def __init__(self, spark: SparkSession, folder: str, movies: DataFrame):
        self._movies = movies
        self._ratings = IncrementalRatings(spark, folder)
        schema = "title string, n_ratings long, rating_sum double"
        self._totals = MergeOnReadTable(
            spark,
            f"{folder}/title_totals",
            schema,
            merge_by_sum(["title"], "n_ratings"),
            "title",
        )

    def update(self, feed: DataFrame, batch_id: int) -> None:
        transitions = self._ratings.advance(feed, batch_id, RATING_KEY)
        self._totals.apply(
            batch_id, title_totals(item_total_changes(transitions), self._movies)
        )

    def current(self) -> DataFrame:
        mean_rating = (F.col("rating_sum") / F.col("n_ratings")).alias("mean_rating")
        return self._totals.read().select("title", "n_ratings", mean_rating)


class IncrementalSimilarity:
    """Maintains item similarity as additive moments. Each batch updates only the pairs with a changed rating."""

    def __init__(self, spark: SparkSession, folder: str):
        self.ratings = IncrementalRatings(spark, folder)
        self.moments = MergeOnReadTable(
            spark, f"{folder}/pair_moments", MOMENTS_SCHEMA, add_moments, "item_a"
        )

    def start_from(self, ratings: DataFrame) -> None:
        """Load a snapshot of current ratings as batch 0."""
        self.ratings.start_from(ratings)
        if not self.moments.has_batch(0):
            self.moments.apply(0, pair_moments(self.ratings.current(before=1)))

    def update(self, feed: DataFrame, batch_id: int) -> None:
        histories = materialize(self.ratings.advance(feed, batch_id, ["user_id"]))
        self.moments.apply(batch_id, compute_moment_deltas(histories))

    def current(self) -> DataFrame:
        return compute_cosine_scores(self.moments.read())

    def strong_changes_since(self, batch_id: int) -> DataFrame:
        """Return `diff_strong_pairs` between the state just before `batch_id` and the current state.

        A pair's rater count is its base count plus later deltas, so it can be strong in a given state only if one of
        the two exceeds half of `MIN_RATERS`. All other pairs are pruned without merging their base and deltas.
        """
        partial_moments = []
        for base, deltas in map(self.moments.base_and_changes, (batch_id, None)):
            partial_moments += [base, add_moments(deltas)]
        above_threshold = reduce(DataFrame.unionByName, partial_moments).filter(
            F.col("num_pairs") > MIN_RATERS // 2
        )
        candidates = materialize(above_threshold.select(*PAIR_KEY).distinct())
        old, new = (
            compute_cosine_scores(self.moments.read(before, only=candidates))
            for before in (batch_id, None)
        )
        return diff_strong_pairs(old, new)

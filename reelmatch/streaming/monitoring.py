"""Daily metrics from the rating feed. Events are deduplicated, so a redelivered event counts only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmatch.functions.scores import squared_error
from reelmatch.functions.times import SECONDS_PER_DAY, is_within_tolerance, utc_day
from reelmatch.operators.changes import is_valid_rate_event
from reelmatch.operators.vectors import predict
from reelmatch.scaling.ordering import top_k
from reelmatch.scaling.scratch import materialize
from reelmatch.sources.merged import AppendOnlyTable, MergeOnReadTable, merge_by_sum
from reelmatch.sources.schemas import SCHEMAS

# An event is on time if it was received at most this long before or after its event time.
ALLOWED_LATENESS_SECONDS = 2 * SECONDS_PER_DAY


def deduplicate_rating_events(feed: DataFrame) -> DataFrame:
    """Return valid rating events, deduplicated by `event_id`. Spark keeps seen ids in the query's state store."""
    return feed.filter(is_valid_rate_event()).dropDuplicates(["event_id"])


class DailyTopItems:
    """Aggregates rating events by item and UTC event date. Events that arrive too early or late go to `untimely`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.untimely = AppendOnlyTable(
            spark, f"{folder}/untimely_events", SCHEMAS["rating_feed"]
        )
        schema = "day date, item_id long, n_events long, rating_sum double"
        merge_counts = merge_by_sum(["day", "item_id"], "n_events")
        self._counts = MergeOnReadTable(
            spark, f"{folder}/daily_counts", schema, merge_counts, "item_id"
        )

    def update(self, events: DataFrame, batch_id: int) -> None:
        """Process a batch from `deduplicate_rating_events`."""
        events = materialize(events).filter(F.col("ts").isNotNull())
        is_on_time = is_within_tolerance(
            F.col("ts"), F.col("received_at"), ALLOWED_LATENESS_SECONDS
        )
        self.untimely.apply(batch_id, events.filter(~is_on_time))
        grouped = events.filter(is_on_time).groupBy(
            utc_day(F.col("ts")).alias("day"), "item_id"
        )
        self._counts.apply(
            batch_id,
            grouped.agg(
                F.count("*").alias("n_events"), F.sum("rating").alias("rating_sum")
            ),
        )

    def current(self, k: int = 10) -> DataFrame:
        """Return the `k` most rated items per day, breaking ties by lowest item id."""
        ranked = top_k(self._counts.read(), ["day"], [F.desc("n_events"), "item_id"], k)
        mean_rating = (F.col("rating_sum") / F.col("n_events")).alias("mean_rating")
        return ranked.select("day", "rank", "item_id", "n_events", mean_rating)


class DailyModelErrors:
    """Tracks a factor model's prediction error and coverage on incoming ratings, by UTC date of receipt."""

    def __init__(
        self, spark: SparkSession, folder: str, users: DataFrame, items: DataFrame
    ):
        self._users = users
        self._items = items
        schema = "day date, n_events long, n_scored long, error_sum double"
        self._totals = MergeOnReadTable(
            spark,
            f"{folder}/daily_errors",
            schema,
            merge_by_sum(["day"], "n_events"),
            "day",
        )

    def update(self, events: DataFrame, batch_id: int) -> None:
        """Process a batch from `deduplicate_rating_events`."""
        scored = predict(materialize(events), self._users, self._items, keep_cold=True)
        totals = scored.groupBy(
            utc_day(F.unix_seconds("received_at")).alias("day")
        ).agg(
            F.count("*").alias("n_events"),
            F.count("prediction").alias("n_scored"),
            F.sum(squared_error()).alias("error_sum"),
        )
        self._totals.apply(batch_id, totals)

    def current(self) -> DataFrame:
        mse = F.try_divide("error_sum", "n_scored")
        return self._totals.read().select(
            "day", "n_events", "n_scored", F.sqrt(mse).alias("rmse"), mse.alias("mse")
        )

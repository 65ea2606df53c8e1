"""Merge the rating feed and catalog updates into existing tables. Duplicates and row order do not affect the result."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmatch.functions.scores import is_in_rating_range
from reelmatch.operators.ratings import RATING_KEY, has_both_ids

RATE = "rate"
DELETE = "delete"
EVENT_ORDER = ["ts", "event_id"]


def is_valid_rate_event() -> Column:
    return (F.col("op") == RATE) & has_both_ids() & is_in_rating_range()


def _rejection_reason() -> Column:
    return (
        F.when(~has_both_ids(), "null_id")
        .when(F.col("ts").isNull(), "null_ts")
        .when((F.col("op") == DELETE) | is_valid_rate_event(), None)
        .when(F.col("op") == RATE, "bad_rating")
        .otherwise("unknown_op")
    )


def find_invalid_events(feed: DataFrame) -> DataFrame:
    """Return the distinct invalid events, each with its first matching rejection `reason`."""
    return (
        feed.withColumn("reason", _rejection_reason())
        .filter(F.col("reason").isNotNull())
        .distinct()
    )


def winning_events(feed: DataFrame) -> DataFrame:
    """Return the latest valid event per user and item, by `ts` and then `event_id`. Deletes have a null rating."""
    event = F.struct(
        *EVENT_ORDER, F.when(F.col("op") == RATE, F.col("rating")).alias("rating")
    )
    latest_events = (
        feed.filter(_rejection_reason().isNull())
        .groupBy(*RATING_KEY)
        .agg(F.max(event).alias("winner"))
    )
    return latest_events.select(
        *RATING_KEY, "winner.rating", "winner.ts", "winner.event_id"
    )


def _join_stored_with_events(
    stored: DataFrame, latest_events: DataFrame
) -> tuple[DataFrame, Column]:
    """Return the full outer join of stored rows and events, and the condition for applying an event.

    On equal `ts` the event takes precedence, unless the stored row came from an event with a higher id.
    """
    order_cols = [name for name in EVENT_ORDER if name in stored.columns]
    stored, latest_events = (
        df.select(
            *RATING_KEY,
            F.struct(F.struct(*order_cols).alias("order"), "rating", "ts").alias(name)
        )
        for name, df in (("stored", stored), ("event", latest_events))
    )
    should_apply = F.col("event").isNotNull() & (
        F.col("stored").isNull() | (F.col("event.order") >= F.col("stored.order"))
    )
    return stored.join(latest_events, RATING_KEY, "full"), should_apply


def apply_events(stored: DataFrame, latest_events: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from `winning_events`. Ratings set by an event get an `origin` of 'feed'."""
    joined, should_apply = _join_stored_with_events(stored, latest_events)
    latest = F.when(should_apply, F.col("event")).otherwise(F.col("stored"))
    origin = F.when(should_apply, "feed").otherwise("stored").alias("origin")
    merged = joined.select(
        *RATING_KEY, latest["rating"].alias("rating"), latest["ts"].alias("ts"), origin
    )
    return merged.filter(F.col("rating").isNotNull())


def rating_transitions(stored: DataFrame, latest_events: DataFrame) -> DataFrame:
    """Return each key's `old_rating` and its `new_rating` after applying `winning_events`. Null means not rated."""
    joined, should_apply = _join_stored_with_events(stored, latest_events)
    new_rating = F.when(should_apply, F.col("event.rating")).otherwise(
        F.col("stored.rating")
    )
    transitions = joined.select(
        *RATING_KEY,
        F.col("stored.rating").alias("old_rating"),
        new_rating.alias("new_rating")
    )
    return transitions.dropna(how="all", subset=["old_rating", "new_rating"])


def item_total_changes(transitions: DataFrame) -> DataFrame:
    """Aggregate `rating_transitions` into per-item deltas of the rating count and sum."""
    return transitions.groupBy("item_id").agg(
        (F.count("new_rating") - F.count("old_rating")).alias("n_ratings"),
        F.sum(F.zeroifnull("new_rating") - F.zeroifnull("old_rating")).alias(
            "rating_sum"
        ),
    )


def apply_catalog_lines(movies: DataFrame, valid_lines: DataFrame) -> DataFrame:
    """Upsert each item's last line into the catalog, adding an `outcome`: inserted, updated or unchanged."""
    details = F.struct("title", "genres")
    updates = valid_lines.groupBy("item_id").agg(
        F.max_by(details, "line_id").alias("new")
    )
    joined = movies.select("item_id", details.alias("old")).join(
        updates, "item_id", "full"
    )
    outcome = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new") != F.col("old"), "updated")
        .otherwise("unchanged")
    )
    merged = joined.select(
        "item_id", F.coalesce("new", "old").alias("details"), outcome.alias("outcome")
    )
    return merged.select("item_id", "details.*", "outcome")

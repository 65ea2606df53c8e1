"""From submitted ratings to the clean table, one rating per user and item, that every model starts from."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmatch.functions.scores import (
    RELEVANCE_THRESHOLD,
    is_relevant,
    is_in_rating_range,
)
from reelmatch.scaling.joins import join_lookup

RATING_KEY = ["user_id", "item_id"]

Keys = DataFrame | Sequence[int] | None


def project_ratings(
    rows: DataFrame, user: str, item: str, rating: str, ts: str | None = None
) -> DataFrame:
    """Bring any table of ratings into the library's column names and types."""
    return rows.select(
        F.col(user).cast("long").alias("user_id"),
        F.col(item).cast("long").alias("item_id"),
        F.col(rating).cast("double").alias("rating"),
        (F.col(ts) if ts else F.lit(None)).cast("long").alias("ts"),
    )


def has_both_ids() -> Column:
    return F.col("user_id").isNotNull() & F.col("item_id").isNotNull()


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with both ids and a rating on the scale."""
    return ratings.filter(has_both_ids() & is_in_rating_range())


def filter_invalid_ratings(ratings: DataFrame) -> DataFrame:
    """All other rows, each with the first `reason` that applies."""
    reason = (
        F.when(F.col("user_id").isNull(), "null_user")
        .when(F.col("item_id").isNull(), "null_item")
        .when(F.col("rating").isNull(), "null_rating")
        .when(~is_in_rating_range(), "off_scale")
    )
    return ratings.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's latest valid rating of each item, and how many they submitted.

    A null `ts` is the oldest and ties go to the higher rating. Being an aggregate rather than a window,
    this collapses floods of repeated votes before the shuffle.
    """
    latest = F.max(F.struct("ts", "rating")).alias("latest")
    return (
        filter_valid_ratings(ratings)
        .groupBy(*RATING_KEY)
        .agg(latest, F.count("*").alias("n_submitted"))
        .select(*RATING_KEY, "latest.rating", "latest.ts", "n_submitted")
    )


def count_ratings_by_item(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("item_id").agg(F.count("*").alias("n_ratings"))


def filter_relevant_ratings(
    ratings: DataFrame, threshold: float = RELEVANCE_THRESHOLD
) -> DataFrame:
    return ratings.filter(is_relevant(threshold))


def filter_by_keys(
    ratings: DataFrame, users: Keys = None, items: Keys = None
) -> DataFrame:
    """Rows whose user and item are in the given sets: lists of ids, or tables with that id column."""
    kept = ratings
    for column, keys in (("item_id", items), ("user_id", users)):
        if isinstance(keys, DataFrame):
            kept = join_lookup(kept, keys.select(column), column, "semi")
        elif keys is not None:
            kept = kept.filter(F.col(column).isin(*keys))
    return kept.select(*ratings.columns)

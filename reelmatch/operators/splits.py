"""Deterministic sampling, train/test splits, cross-validation folds and cold-start analysis."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmatch.functions.hashing import NUM_BUCKETS, split_bucket, uniform_hash
from reelmatch.functions.scores import safe_ratio
from reelmatch.operators.ratings import RATING_KEY
from reelmatch.scaling.joins import join_lookup
from reelmatch.scaling.scratch import materialize
from reelmatch.sources.literals import literal_frame

# The factor models and the edge sample share one split seed; the regression uses its own.
MODEL_SEED = 7856
REGRESSION_SEED = 42
TEST_FRACTION = 0.2
N_FOLDS = 5

COLD_START_STATUSES = ("scorable", "new_user", "new_item", "both_new")


def get_distinct_keys(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).dropna().distinct()


def sample_keys(df: DataFrame, column: str, n: int = 100, seed: int = 0) -> DataFrame:
    """Sample up to `n` distinct keys uniformly, regardless of how many rows each key has.

    The keys with the lowest hash values are selected.
    """
    key_hash = uniform_hash(F.xxhash64(column, F.lit(column)), seed)
    return get_distinct_keys(df, column).orderBy(key_hash, column).limit(n)


def is_held_out(
    seed: int = MODEL_SEED,
    fraction: float = TEST_FRACTION,
    keys: list[str] = RATING_KEY,
) -> Column:
    """Return whether a row is in the test set. `fraction` is rounded to the nearest whole percent."""
    return split_bucket(*keys, seed) >= NUM_BUCKETS - round(fraction * NUM_BUCKETS)


def split_label(seed: int) -> Column:
    return F.when(is_held_out(seed), "test").otherwise("train")


def fold_index(n_folds: int = N_FOLDS, seed: int = MODEL_SEED) -> Column:
    return split_bucket(*RATING_KEY, seed) % n_folds


class Split(NamedTuple):
    """All ratings and their disjoint train and test sets."""

    ratings: DataFrame
    train: DataFrame
    test: DataFrame


def train_test_split(
    ratings: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = MODEL_SEED,
    method: str = "hash",
) -> Split:
    """Split ratings without stratification, and materialize the result so that each set can be read repeatedly.

    With 'hash', a row's assignment depends only on its two ids; with 'random', it also depends on partitioning.
    """
    if method not in ("hash", "random"):
        raise ValueError(f"method must be 'hash' or 'random', not {method!r}")
    held_out = (
        is_held_out(seed, test_fraction)
        if method == "hash"
        else F.rand(seed) < test_fraction
    )
    flagged = materialize(ratings.withColumn("held_out", held_out))
    datasets = (
        flagged,
        flagged.filter(~F.col("held_out")),
        flagged.filter(F.col("held_out")),
    )
    return Split(*[df.drop("held_out") for df in datasets])


def assign_splits(ratings: DataFrame) -> DataFrame:
    """Add train/test labels for the ALS and regression splits, and a fold index for ALS training rows."""
    fold = F.when(~is_held_out(), fold_index())
    return ratings.withColumns(
        {
            "als_side": split_label(MODEL_SEED),
            "fold": fold,
            "linear_side": split_label(REGRESSION_SEED),
        }
    )


def with_cold_start_status(train: DataFrame, test: DataFrame) -> DataFrame:
    """Add a `status` to each test rating, indicating which of its ids are missing from the training set."""
    flagged = test
    for key, flag in (("user_id", "new_user"), ("item_id", "new_item")):
        # Join on the unseen ids, which make a much smaller lookup table than the seen ones.
        unseen_ids = materialize(
            get_distinct_keys(test, key).join(
                get_distinct_keys(train, key), key, "anti"
            )
        )
        flagged = join_lookup(
            flagged, unseen_ids.withColumn(flag, F.lit(True)), key, "left"
        )
    status = (
        F.when(F.col("new_user") & F.col("new_item"), "both_new")
        .when(F.col("new_user"), "new_user")
        .when(F.col("new_item"), "new_item")
        .otherwise("scorable")
    )
    return flagged.select(*test.columns, status.alias("status"))


def filter_scorable_ratings(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return the test ratings whose user and item both appear in the training set."""
    return (
        with_cold_start_status(train, test)
        .filter(F.col("status") == "scorable")
        .drop("status")
    )


def count_by_cold_start_status(train: DataFrame, test: DataFrame) -> DataFrame:
    """Count test ratings, users and items for all four cold-start statuses, with each status's share of ratings."""
    labelled = with_cold_start_status(train, test)
    counts = labelled.groupBy("status").agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
    )
    statuses = literal_frame(
        test.sparkSession,
        [(status,) for status in COLD_START_STATUSES],
        "status string",
    )
    filled_counts = statuses.join(counts, "status", "left").fillna(0)
    return filled_counts.withColumn(
        "share", safe_ratio("n_ratings", F.sum("n_ratings").over(Window.partitionBy()))
    )

"""Cleaned inputs shared across jobs.

Current ratings and item similarity are computed from the raw ratings, unless the jobs of the same names
have already materialized them in the data directory from the current version of the ratings table.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmatch.operators.ratings import get_latest_ratings
from reelmatch.operators.similarity import filter_strong_pairs, compute_strong_pairs
from reelmatch.operators.splits import MODEL_SEED, Split, train_test_split
from reelmatch.operators.vectors import filter_valid_vectors
from reelmatch.scaling.scratch import materialize_if_shuffled
from reelmatch.sources.stored import StoredTable
from reelmatch.sources.tables import read_table, get_table_version


def write_derived_table(
    df: DataFrame, path: str, ratings_version: str | None
) -> DataFrame:
    """Write a derived table, tagged with the ratings version from `get_table_version` taken before reading them."""
    return StoredTable(df.sparkSession, path).replace(
        df, {"ratings_version": ratings_version}
    )


def _read_derived(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame | None:
    """Read a derived table, or return None if it is missing or was built from a different ratings version."""
    table = StoredTable(spark, f"{data_dir}/{table_name}")
    if not table.exists():
        return None
    is_current = get_table_version(spark, data_dir, "ratings") in (
        None,
        (table.note() or {}).get("ratings_version"),
    )
    return table.read() if is_current else None


def scan_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current ratings without materializing them, for jobs that read them once."""
    stored_df = _read_derived(spark, data_dir, "current_ratings")
    ratings_df = (
        get_latest_ratings(read_table(spark, data_dir, "ratings"))
        if stored_df is None
        else stored_df
    )
    return ratings_df.drop("n_submitted")


def load_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current ratings without timestamps, materialized for reuse if they require a shuffle."""
    return materialize_if_shuffled(scan_current_ratings(spark, data_dir).drop("ts"))


def load_split(spark: SparkSession, data_dir: str, seed: int = MODEL_SEED) -> Split:
    """Return an 80/20 train/test split of the current ratings, without timestamps."""
    return train_test_split(scan_current_ratings(spark, data_dir).drop("ts"), seed=seed)


def load_strong_pairs(
    spark: SparkSession, data_dir: str, ratings_df: DataFrame | None = None
) -> DataFrame:
    """Return the strong item pairs over all current ratings. Pass `ratings_df` to reuse already loaded ratings."""
    if (similarity_df := _read_derived(spark, data_dir, "item_similarity")) is not None:
        return filter_strong_pairs(similarity_df)
    return compute_strong_pairs(
        load_current_ratings(spark, data_dir) if ratings_df is None else ratings_df
    )


def read_saved_model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the valid user and movie vectors of the imported factor model."""
    users_df, items_df = (
        filter_valid_vectors(read_table(spark, data_dir, name))
        for name in ("user_vectors", "movie_vectors")
    )
    return users_df, items_df

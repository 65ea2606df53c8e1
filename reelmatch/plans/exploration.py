"""Jobs that profile and explore the ratings and the catalog."""

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from reelmatch.operators import matrix, popularity, profiling
from reelmatch.operators.catalog import with_catalog
from reelmatch.operators.ranking import relevant_lists
from reelmatch.operators.ratings import filter_by_keys
from reelmatch.plans.inputs import load_current_ratings, scan_current_ratings
from reelmatch.sources.literals import literal_frame
from reelmatch.sources.stored import overwrite_table
from reelmatch.sources.tables import resolve_output_folder, read_table

WIDE_MATRIX_ITEMS = 10


def input_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, distinct users and distinct items in the raw ratings and the catalog."""
    return profiling.table_counts(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


def ratings_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 raw ratings in a deterministic order."""
    return profiling.preview(
        read_table(spark, data_dir, "ratings"), ["user_id", "item_id", "ts", "rating"]
    )


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls, duplicates, invalid ratings and missing catalog entries that would distort the models."""
    return profiling.count_faults(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


def ratings_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the current ratings to the catalog to add each movie's title and genres."""
    return with_catalog(
        scan_current_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def filter_ratings_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw ratings whose user and movie both appear in the imported factor model."""
    ratings, users, items = (
        read_table(spark, data_dir, name)
        for name in ("ratings", "user_vectors", "movie_vectors")
    )
    return filter_by_keys(ratings, users, items)


def user_item_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full user-item rating matrix, with one sparse row per user."""
    return matrix.sparse_matrix(scan_current_ratings(spark, data_dir))


def wide_rating_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a dense matrix of all users by the ten most rated movies, in columns r1 to r10.

    Writes the `matrix_columns` table, which maps each column name to its item id.
    """
    ratings = load_current_ratings(spark, data_dir)
    column_names = [f"r{rank}" for rank in range(1, WIDE_MATRIX_ITEMS + 1)]
    item_by_column = dict(
        zip_longest(
            column_names, popularity.most_rated_items(ratings, WIDE_MATRIX_ITEMS)
        )
    )
    column_mapping = literal_frame(
        spark, list(item_by_column.items()), "column_name string, item_id long"
    )
    overwrite_table(
        column_mapping.coalesce(1),
        f"{resolve_output_folder(spark, output, 'wide_rating_matrix')}/matrix_columns",
    )
    return matrix.dense_matrix(ratings, item_by_column)


def sampled_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 100 users and 100 movies and return their rating matrix for plotting as a heatmap."""
    return matrix.sampled_grid(read_table(spark, data_dir, "ratings"))


def relevant_item_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the movies that each user rated 4 or higher, as ground truth for ranking evaluation."""
    return relevant_lists(scan_current_ratings(spark, data_dir))


def title_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all titles by rating count for plotting as a long-tail chart."""
    return popularity.long_tail(
        scan_current_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def item_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated movies, with their mean rating and the cumulative share of all ratings."""
    return popularity.item_profile(
        scan_current_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the movie count, rating count and mean rating for each genre."""
    return popularity.genre_profile(
        scan_current_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )

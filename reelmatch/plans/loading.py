"""Jobs that ingest source files and raw ratings into the tables used by downstream jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmatch.operators import csv_lines
from reelmatch.operators.ratings import filter_invalid_ratings, get_latest_ratings
from reelmatch.operators.splits import assign_splits
from reelmatch.plans.inputs import scan_current_ratings, write_derived_table
from reelmatch.scaling.scratch import cached
from reelmatch.sources.stored import overwrite_table
from reelmatch.sources.tables import (
    resolve_output_folder,
    read_table,
    get_table_version,
)


def _ingest_lines(
    lines_df: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    folder: str,
    table: str,
) -> DataFrame:
    """Write valid lines to `table`, quarantine invalid lines and headers, and return each data line with its status."""
    overwrite_table(
        csv_lines.find_invalid_headers(lines_df, table),
        f"{folder}/{table}_wrong_headers",
    )
    with cached(parse(lines_df)) as parsed_df:
        rejected_df = overwrite_table(
            csv_lines.rejected_lines(parsed_df), f"{folder}/{table}_quarantine"
        )
        accepted_df = overwrite_table(
            csv_lines.accepted_lines(parsed_df), f"{folder}/{table}"
        )
    report_df = accepted_df.drop("file_name").withColumn("status", F.lit(csv_lines.OK))
    return report_df.union(rejected_df.select(*report_df.columns))


def load_ratings_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load ratings CSV files into a typed table, quarantining invalid lines.

    Writes `ratings`, `ratings_quarantine` and `ratings_wrong_headers`, and returns each line's values and status.
    """
    lines_df = read_table(spark, data_dir, "rating_lines")
    folder = resolve_output_folder(spark, output, "load_ratings_csv")
    return _ingest_lines(lines_df, csv_lines.parse_rating_lines, folder, "ratings")


def load_movies_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load catalog CSV files with quoted titles into a typed table, quarantining invalid lines.

    Writes `movies`, `movies_quarantine` and `movies_wrong_headers`, and returns each line's values and status.
    """
    lines_df = read_table(spark, data_dir, "movie_lines")
    folder = resolve_output_folder(spark, output, "load_movies_csv")
    return _ingest_lines(lines_df, csv_lines.parse_movie_lines, folder, "movies")


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each ratings file from all its lines, to identify files that violate the schema."""
    return csv_lines.infer_rating_types(read_table(spark, data_dir, "rating_lines"))


def current_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the raw ratings, keeping the latest valid rating per user and item.

    Writes `current_ratings`. Invalid rows go to `current_ratings_quarantine` with their rejection reason.
    """
    folder = resolve_output_folder(spark, output, "current_ratings")
    version = get_table_version(spark, data_dir, "ratings")
    raw_df = read_table(spark, data_dir, "ratings")
    overwrite_table(
        filter_invalid_ratings(raw_df), f"{folder}/current_ratings_quarantine"
    )
    return write_derived_table(
        get_latest_ratings(raw_df), f"{folder}/current_ratings", version
    )


def train_test_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each current rating to train or test in both 80/20 splits, and assign cross-validation folds.

    Writes `splits`, partitioned by split label so that reading only train or test benefits from partition pruning.
    """
    splits_df = assign_splits(scan_current_ratings(spark, data_dir).drop("ts"))
    folder = resolve_output_folder(spark, output, "train_test_split")
    return overwrite_table(
        splits_df, f"{folder}/splits", partition_by=("als_side", "linear_side")
    )

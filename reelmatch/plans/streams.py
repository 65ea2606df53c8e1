"""Streaming jobs. Each processes the files that have arrived since its last run in `output`, then returns.

To run a job continuously, pass the same stream and `update` method to `reelmatch.streaming.runner.start_stream`.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmatch.plans.inputs import read_saved_model, scan_current_ratings
from reelmatch.sources.tables import (
    is_parquet,
    locate_table,
    resolve_output_folder,
    read_table,
)
from reelmatch.streaming.factors import IncrementalFactorModel
from reelmatch.streaming.ingest import RatingsIngest
from reelmatch.streaming.lists import ListFeedback, IncrementalTopScores
from reelmatch.streaming.monitoring import (
    DailyModelErrors,
    DailyTopItems,
    deduplicate_rating_events,
)
from reelmatch.streaming.ratings import (
    IncrementalRatings,
    IncrementalSimilarity,
    IncrementalTitlePopularity,
)
from reelmatch.streaming.runner import (
    process_available_batches,
    stream_table,
    stream_text,
)


def _stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return stream_table(spark, locate_table(spark, data_dir, table), table)


def stream_ingest_ratings_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append ratings from incoming CSV files to a typed table exactly once, quarantining invalid lines."""
    folder = resolve_output_folder(spark, output, "stream_ingest_ratings_csv")
    ingest = RatingsIngest(spark, folder)
    source = locate_table(spark, data_dir, "rating_lines")
    if is_parquet(source, "rating_lines"):
        process_available_batches(
            stream_table(spark, source, "rating_lines"), ingest.update, folder
        )
    else:
        process_available_batches(
            stream_text(spark, source), ingest.update_from_text, folder
        )
    return ingest.ratings.read()


def stream_current_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the current ratings table from the rating feed."""
    folder = resolve_output_folder(spark, output, "stream_current_ratings")
    ratings = IncrementalRatings(spark, folder)
    process_available_batches(
        _stream(spark, data_dir, "rating_feed"), ratings.update, folder
    )
    return ratings.current()


def stream_title_popularity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each title's rating count and mean rating as ratings are inserted, updated and deleted."""
    folder = resolve_output_folder(spark, output, "stream_title_popularity")
    popularity = IncrementalTitlePopularity(
        spark, folder, read_table(spark, data_dir, "movies")
    )
    process_available_batches(
        _stream(spark, data_dir, "rating_feed"), popularity.update, folder
    )
    return popularity.current()


def stream_item_similarity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain item similarity as ratings are inserted, updated and deleted."""
    folder = resolve_output_folder(spark, output, "stream_item_similarity")
    similarity = IncrementalSimilarity(spark, folder)
    process_available_batches(
        _stream(spark, data_dir, "rating_feed"), similarity.update, folder
    )
    return similarity.current()


def stream_daily_top_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each day's 10 most rated movies by event time, quarantining events more than 48 hours late or early."""
    folder = resolve_output_folder(spark, output, "stream_daily_top_items")
    top_items = DailyTopItems(spark, folder)
    process_available_batches(
        deduplicate_rating_events(_stream(spark, data_dir, "rating_feed")),
        top_items.update,
        folder,
    )
    return top_items.current()


def stream_model_errors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score incoming ratings with the imported model, and track daily errors and ratings dropped due to cold start."""
    folder = resolve_output_folder(spark, output, "stream_model_errors")
    model_errors = DailyModelErrors(spark, folder, *read_saved_model(spark, data_dir))
    process_available_batches(
        deduplicate_rating_events(_stream(spark, data_dir, "rating_feed")),
        model_errors.update,
        folder,
    )
    return model_errors.current()


def stream_top_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each user's top-10 list as new and revised scores arrive from the live model."""
    folder = resolve_output_folder(spark, output, "stream_top_scores")
    top_scores = IncrementalTopScores(spark, folder)
    process_available_batches(
        _stream(spark, data_dir, "score_log"), top_scores.update, folder
    )
    return top_scores.current()


def stream_list_feedback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the shown-list and rating streams to find the recommendations that were rated within a day."""
    folder = resolve_output_folder(spark, output, "stream_list_feedback")
    feedback = ListFeedback(spark, folder)
    events_df = ListFeedback.combine(
        _stream(spark, data_dir, "shown_lists"), _stream(spark, data_dir, "ratings")
    )
    process_available_batches(events_df, feedback.update, folder)
    return feedback.current()


def stream_model_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the imported model from each micro-batch of the rating feed and return its published top-10 lists."""
    folder = resolve_output_folder(spark, output, "stream_model_refresh")
    model = IncrementalFactorModel(spark, folder)
    model.start_from(
        scan_current_ratings(spark, data_dir), *read_saved_model(spark, data_dir)
    )
    process_available_batches(
        _stream(spark, data_dir, "rating_feed"), model.update, folder
    )
    return model.current()

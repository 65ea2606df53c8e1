"""Jobs that merge changes into stored tables. The first run in an output folder initializes the target table."""

from pyspark.sql import DataFrame, SparkSession

from reelmatch.operators import changes, csv_lines
from reelmatch.operators.profiling import fingerprint
from reelmatch.plans.inputs import scan_current_ratings
from reelmatch.scaling.scratch import cached
from reelmatch.sources.stored import StoredTable, overwrite_table
from reelmatch.sources.tables import resolve_output_folder, read_table
from reelmatch.streaming.ratings import IncrementalSimilarity


def upsert_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the rating feed's inserts, updates and deletes into the stored ratings.

    Atomically replaces `ratings` and writes invalid events to `rating_feed_quarantine`.
    Nothing is written if the feed matches the most recently merged one.
    """
    folder = resolve_output_folder(spark, output, "upsert_ratings")
    table = StoredTable(spark, f"{folder}/ratings")
    target_df = (
        table.read()
        if table.exists()
        else table.replace(scan_current_ratings(spark, data_dir))
    )
    feed_df = read_table(spark, data_dir, "rating_feed")

    def merge_feed() -> DataFrame:
        overwrite_table(
            changes.find_invalid_events(feed_df), f"{folder}/rating_feed_quarantine"
        )
        return changes.apply_events(target_df, changes.winning_events(feed_df))

    return table.ensure({"feed": fingerprint(feed_df)}, merge_feed)


def upsert_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert catalog CSV files into the stored catalog and return the merge outcome for each movie.

    Atomically replaces `movies`, and writes the report to `outcomes` and invalid lines to `movie_lines_quarantine`.
    """
    folder = resolve_output_folder(spark, output, "upsert_catalog")
    table = StoredTable(spark, f"{folder}/movies")
    target_df = (
        table.read()
        if table.exists()
        else table.replace(read_table(spark, data_dir, "movies"))
    )
    with cached(
        csv_lines.parse_movie_lines(read_table(spark, data_dir, "movie_lines"))
    ) as parsed_df:
        overwrite_table(
            csv_lines.rejected_lines(parsed_df), f"{folder}/movie_lines_quarantine"
        )
        outcomes_df = overwrite_table(
            changes.apply_catalog_lines(target_df, csv_lines.accepted_lines(parsed_df)),
            f"{folder}/outcomes",
        )
    table.replace(outcomes_df.drop("outcome"))
    return outcomes_df


def refresh_item_similarity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored similarity from the rating feed and report changes to the strong pairs.

    Only pairs affected by a changed rating are recomputed. Each feed is first written to the `feeds` write-ahead log,
    so the next run can resume an interrupted update and the same feed is not applied twice in a row.
    """
    folder = resolve_output_folder(spark, output, "refresh_item_similarity")
    similarity = IncrementalSimilarity(spark, folder)
    similarity.start_from(scan_current_ratings(spark, data_dir))

    feed_df = read_table(spark, data_dir, "rating_feed")
    feed_log = StoredTable(spark, f"{folder}/feeds")
    feed_log.ensure({"feed": fingerprint(feed_df)}, lambda: feed_df)
    # Batch 0 is the initial state, so the n-th logged feed is batch n.
    n_feeds = feed_log.next_version()
    for batch_id in range(similarity.moments.next_batch(), n_feeds + 1):
        similarity.update(feed_log.read(before=batch_id), batch_id)
    return similarity.strong_changes_since(n_feeds)

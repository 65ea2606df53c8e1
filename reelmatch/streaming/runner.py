"""Helpers for reading streaming sources and running an update function on each micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from reelmatch import filesystem
from reelmatch.scaling.limits import Limit
from reelmatch.scaling.scratch import scratch_scope
from reelmatch.sources.csv_files import load_csv_with_schema, with_file_position
from reelmatch.sources.schemas import get_declared_schema
from reelmatch.sources.tables import is_parquet, find_stored_table

# Maximum input size per micro-batch, so that a large backlog is split across several batches.
BATCH_BYTES = Limit("spark.reelmatch.batchBytes", 64 << 30)

Update = Callable[[DataFrame, int], None]


def _build_stream_reader(spark: SparkSession) -> DataStreamReader:
    # Track seen files indefinitely, so that a file is never skipped for having an old modification time.
    return spark.readStream.options(
        maxBytesPerTrigger=BATCH_BYTES.of(spark), maxFileAge="36500d"
    )


def stream_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Stream Parquet or CSV data from a folder or a single file, using the table's declared schema.

    For a table written by a job, only the commits that exist when the stream starts are read.
    """
    if stored_table := find_stored_table(spark, path):
        folders = ",".join(commit.folder for commit in stored_table.commits())
        return (
            _build_stream_reader(spark)
            .schema(get_declared_schema(table))
            .parquet(f"{path}/{{{folders}}}")
        )
    source = path
    if not filesystem.is_directory(spark, path):
        # The file source accepts only directories and globs, so use a glob that matches just this file.
        folder, file_name = path.rsplit("/", 1)
        source = f"{folder}/{{{file_name}}}"
    if is_parquet(path, table):
        return (
            _build_stream_reader(spark)
            .schema(get_declared_schema(table))
            .parquet(source)
        )
    return load_csv_with_schema(_build_stream_reader(spark), source, table)


def stream_text(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from the text files in a folder, with the file positions that `with_line_numbers` requires."""
    return with_file_position(_build_stream_reader(spark).text(folder, lineSep="\n"))


def start_stream(
    stream: DataFrame, update: Update, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that calls `update` on each micro-batch of `stream`, resuming from the checkpoint in `folder`.

    If `every` is a trigger interval such as '1 minute', the query runs until it is stopped. Otherwise it
    terminates after processing all available data.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            update(batch, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(run_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{folder}/checkpoint").start()


def process_available_batches(stream: DataFrame, update: Update, folder: str) -> None:
    """Process all data that has arrived since the last run, blocking until done."""
    start_stream(stream, update, folder).awaitTermination()

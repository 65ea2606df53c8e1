"""Streaming ingestion of ratings CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmatch.operators.csv_lines import (
    accepted_lines,
    parse_rating_lines,
    rejected_lines,
)
from reelmatch.scaling.scratch import cached
from reelmatch.sources.csv_files import with_line_numbers
from reelmatch.sources.merged import AppendOnlyTable
from reelmatch.sources.schemas import SCHEMAS


class RatingsIngest:
    """Appends valid lines to `ratings`, and rejected lines to `quarantine` with their file, line number and status."""

    def __init__(self, spark: SparkSession, folder: str):
        ratings_schema = SCHEMAS["ratings"]
        self.ratings = AppendOnlyTable(
            spark,
            f"{folder}/ratings",
            f"line_id long, file_name string, {ratings_schema}",
        )
        self.quarantine = AppendOnlyTable(
            spark,
            f"{folder}/quarantine",
            f"{SCHEMAS['rating_lines']}, {ratings_schema}, status string",
        )
        self.files = AppendOnlyTable(
            spark, f"{folder}/files", "file_name string, n_lines long"
        )

    def update(self, lines: DataFrame, batch_id: int) -> None:
        """Ingest a batch of numbered lines."""
        with cached(parse_rating_lines(lines)) as parsed:
            self.quarantine.apply(batch_id, rejected_lines(parsed))
            self.ratings.apply(batch_id, accepted_lines(parsed))

    def update_from_text(self, raw_lines: DataFrame, batch_id: int) -> None:
        """Ingest a batch from `stream_text`, continuing the line numbering of previously ingested files."""
        (line_offset,) = self.files.read(before=batch_id).agg(F.sum("n_lines")).first()
        lines = with_line_numbers(raw_lines, line_offset or 0)
        self.files.apply(
            batch_id, lines.groupBy("file_name").agg(F.count("*").alias("n_lines"))
        )
        self.update(lines, batch_id)

"""Read ratings and catalog CSV files as typed tables, or as numbered lines for strict ingestion."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from reelmatch.operators.csv_lines import (
    accepted_lines,
    header_names,
    parse_movie_lines,
    parse_rating_lines,
)
from reelmatch.scaling.joins import join_lookup
from reelmatch.scaling.ordering import running_sum, with_running_aggregates
from reelmatch.scaling.scratch import materialize
from reelmatch.sources.schemas import CSV_HEADERS, SchemaError, get_declared_schema

_CSV_OPTIONS = {"header": True, "escape": '"', "enforceSchema": False}


def read_ratings(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Read ratings from CSV files with a header. Malformed lines become all-null rows, which count as invalid."""
    return read_csv_table(spark, path, "ratings", infer)


def read_items(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Read the catalog from CSV files with a header. Quotes inside a quoted title are escaped by doubling."""
    return read_csv_table(spark, path, "movies", infer)


def read_csv_table(
    spark: SparkSession, path: str, table: str, infer: bool = False
) -> DataFrame:
    """Read a CSV table with its declared schema, or infer the schema at the cost of an extra scan."""
    headers = CSV_HEADERS[table]
    df = spark.read.csv(path, inferSchema=infer, **_CSV_OPTIONS)
    if df.columns != list(headers):
        raise SchemaError(f"{path} has the header {df.columns}, not {list(headers)}")
    return (
        df.withColumnsRenamed(headers)
        if infer
        else load_csv_with_schema(spark.read, path, table)
    )


def load_csv_with_schema(
    reader: DataFrameReader | DataStreamReader, path: str, table: str
) -> DataFrame:
    """Load CSV files as a batch or stream, using the declared schema and the ingestion jobs' parsing rules.

    Malformed ratings lines become all-null rows, and malformed catalog lines are dropped. The read fails if a
    header lists the columns in a different order.
    """
    header = list(CSV_HEADERS[table])
    line = F.col("value")
    is_header = line.contains(header[0]) & (
        F.sort_array(header_names(line)) == F.lit(sorted(header))
    )
    header_error = F.raise_error(F.concat(F.lit(f"{path} has the header "), line))
    validated_line = (
        F.when(~is_header, line)
        .when(header_names(line) == F.lit(header), "")
        .otherwise(header_error)
    )
    # Headers are detected by content and blanked, so a placeholder line number is enough.
    lines = _add_pushdown_barrier(
        reader.text(path, lineSep="\n").select(
            validated_line.alias("line"), F.lit(0).alias("line_no")
        )
    )
    columns = get_declared_schema(table).names
    if table == "ratings":
        return _add_pushdown_barrier(parse_rating_lines(lines).select(*columns))
    return accepted_lines(
        _add_pushdown_barrier(parse_movie_lines(lines).select(*columns, "status"))
    )


def _add_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Add a no-op generator so Spark does not inline the parsing expressions into every downstream filter."""
    return df.select(F.inline(F.array(F.struct("*"))))


def with_file_position(text_df: DataFrame) -> DataFrame:
    """Add source file and input split metadata to each line of a batch or streaming text source."""
    return text_df.select(
        F.col("_metadata.file_modification_time").alias("delivered_at"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def with_line_numbers(df: DataFrame, line_id_offset: int = 0) -> DataFrame:
    """Assign each line a per-file `line_no` and a global `line_id` that increases in delivery order.

    Lines are numbered within their input split and offset by the line counts of preceding splits. They are never
    shuffled, and large files are still read in parallel.
    """
    lines = materialize(df.withColumn("serial", F.monotonically_increasing_id()))
    split_keys = ["delivered_at", "file_name", "split_start"]
    splits = lines.groupBy(*split_keys).agg(
        F.count("*").alias("n_lines"), F.max("serial").alias("last_serial")
    )
    splits = with_running_aggregates(
        splits, [], split_keys, last_id=running_sum(F.col("n_lines"))
    )
    splits = with_running_aggregates(
        splits, ["file_name"], ["split_start"], last_no=running_sum(F.col("n_lines"))
    )
    offset_from_end = F.col("last_serial") - F.col("serial")
    return join_lookup(lines, materialize(splits), split_keys).select(
        (F.col("last_id") - offset_from_end + line_id_offset).alias("line_id"),
        "file_name",
        (F.col("last_no") - offset_from_end).alias("line_no"),
        "line",
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in a landing directory as (line_id, file_name, line_no, line)."""
    return with_line_numbers(with_file_position(spark.read.text(folder, lineSep="\n")))

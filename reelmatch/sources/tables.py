"""Resolve a job's input tables and output directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmatch import filesystem
from reelmatch.scaling.scratch import get_checkpoint_root
from reelmatch.sources.csv_files import read_csv_table, read_lines
from reelmatch.sources.schemas import CSV_HEADERS, LINE_TABLES, conform_to_schema
from reelmatch.sources.stored import StoredTable


def locate_table(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return the path of `table` in `data_dir`, trying `<table>.parquet`, then `<table>.csv`, then `<table>`."""
    candidates = (
        [f"{table}.parquet", f"{table}.csv", table]
        if table in CSV_HEADERS
        else [f"{table}.parquet", table]
    )
    for name in candidates:
        if filesystem.exists(spark, f"{data_dir}/{name}"):
            return f"{data_dir}/{name}"
    raise FileNotFoundError(f"{data_dir} holds none of {candidates}")


def is_parquet(path: str, table: str) -> bool:
    """Return whether to read `path` as Parquet: it has a `.parquet` extension, or the table has no CSV format."""
    return path.rstrip("/").endswith(".parquet") or table not in (
        *CSV_HEADERS,
        *LINE_TABLES,
    )


def find_stored_table(spark: SparkSession, path: str) -> StoredTable | None:
    """Return the `StoredTable` at `path`, or None if there is none."""
    table = StoredTable(spark, path)
    return table if filesystem.is_directory(spark, path) and table.exists() else None


def read_location(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read `table` from a `StoredTable`, Parquet or CSV files, and conform it to its declared schema."""
    if stored_table := find_stored_table(spark, path):
        df = stored_table.read()
    elif is_parquet(path, table):
        df = spark.read.parquet(path)
    else:
        df = (
            read_lines(spark, path)
            if table in LINE_TABLES
            else read_csv_table(spark, path, table)
        )
    return conform_to_schema(df, table)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_location(spark, locate_table(spark, data_dir, table), table)


def get_table_version(spark: SparkSession, data_dir: str, table: str) -> str | None:
    """Return a metadata-only fingerprint that changes with the table's files, or None if the table does not exist."""
    try:
        path = locate_table(spark, data_dir, table)
    except FileNotFoundError:
        return None
    if stored_table := find_stored_table(spark, path):
        return stored_table.commits()[0].folder
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    file_hash = F.xxhash64(
        F.substring_index("path", "/", -1), "length", "modificationTime"
    ).cast("decimal(28,0)")
    return "{}:{}".format(*files.agg(F.count("*"), F.sum(file_hash)).first())


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return `output_dir` if set; otherwise a new directory for the job under the shared checkpoint directory."""
    return (
        output_dir
        or filesystem.RunDirectory(
            spark, get_checkpoint_root(spark), f"reelmatch-{job_name}"
        ).path
    )

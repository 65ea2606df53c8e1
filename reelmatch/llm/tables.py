"""Corpus table reader, and column helpers for passing rows through an operator unchanged."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table.

    Also sets a low byte limit for Arrow batches if the session has none. By default Spark sends Python 10,000
    texts per batch, and each task then holds several copies of them in off-heap memory.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def row_struct() -> Column:
    """Pack all input columns into a struct to avoid name collisions with temporary columns. Unpack with `row.*`."""
    return F.struct("*").alias("row")


def as_long(name: str) -> Column:
    return F.col(name).cast("long").alias(name)


def as_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def encode_nulls_last_key(name: str) -> Column:
    """Encode a column as a non-null key, so that null values match in joins and sort last."""
    return F.coalesce(
        F.concat(F.lit("="), F.col(name).cast("string")), F.lit("null")
    ).alias(name)


def decode_nulls_last_key(key: Column) -> Column:
    return F.when(key.startswith("="), F.substr(key, F.lit(2)))

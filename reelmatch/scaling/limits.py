"""Size thresholds and checks for choosing a query plan. They never affect results."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

WORD_BYTES = 8
SAMPLED_ROWS_PER_TASK = 2000


@dataclass(frozen=True)
class Limit:
    """A threshold that can be overridden by setting `key` in the Spark session config."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum uncompressed size of a broadcast table.
BROADCAST_BYTES = Limit("spark.reelmatch.broadcastBytes", 64 << 20)
# Maximum rows one task should process. Keys with more rows are split across tasks.
MAX_ROWS_PER_TASK = Limit("spark.reelmatch.taskRows", 2_000_000)
# Rating histories longer than this are split into blocks before generating item pairs.
HISTORY_BLOCK_SIZE = Limit("spark.reelmatch.historyBlock", 512)
# Memory budget per training task for the running least-squares sums of all items.
EQUATION_BYTES = Limit("spark.reelmatch.equationBytes", 256 << 20)
# Memory budget per task for the running sums of all item pairs between two catalog blocks.
PAIR_BYTES = Limit("spark.reelmatch.pairBytes", 256 << 20)


@dataclass(frozen=True)
class TableSize:
    rows: int
    bytes: int


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    elif isinstance(dtype, StructType):
        payload_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in dtype
        )
    elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        payload_bytes = F.array_size(value).cast("long") * WORD_BYTES
    elif isinstance(dtype, ArrayType):
        zero = F.lit(0).cast("long")
        payload_bytes = F.aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_value_bytes(x, dtype.elementType),
        )
    else:
        return F.lit(WORD_BYTES)
    return WORD_BYTES + F.coalesce(payload_bytes, F.lit(0))


def measure_size(df: DataFrame) -> TableSize:
    """Return the row count and estimated in-memory size, which can far exceed the compressed file size."""
    row_bytes = sum(
        (_estimate_value_bytes(df[field.name], field.dataType) for field in df.schema),
        F.lit(WORD_BYTES),
    )
    ((n_rows, n_bytes),) = df.agg(F.count("*"), F.sum(row_bytes)).collect()
    return TableSize(n_rows, n_bytes or 0)


def fits_broadcast(df: DataFrame) -> bool:
    return measure_size(df).bytes <= BROADCAST_BYTES.of(df.sparkSession)


def groups_fit_tasks(df: DataFrame, keys: list[str]) -> bool:
    """Return whether every group is within the per-task row limit, using a small sample accurate to a few percent."""
    max_task_rows = MAX_ROWS_PER_TASK.of(df.sparkSession)
    fraction = min(1.0, SAMPLED_ROWS_PER_TASK / max_task_rows)
    (max_count,) = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .count()
        .agg(F.max("count"))
        .first()
    )
    return (max_count or 0) <= max_task_rows * fraction


def estimate_task_count(
    spark: SparkSession, n_rows: float, cluster_share: float = 1.0
) -> int:
    """Return the task count needed to use `cluster_share` of the cores and stay within the per-task row limit."""
    n_cores = math.ceil(spark.sparkContext.defaultParallelism * cluster_share)
    return max(n_cores, math.ceil(n_rows / MAX_ROWS_PER_TASK.of(spark)))

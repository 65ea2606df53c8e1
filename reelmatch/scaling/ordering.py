"""Ranking and running aggregates over groups of any size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmatch.scaling.limits import groups_fit_tasks
from reelmatch.scaling.scratch import materialize, materialize_if_shuffled

Order = Sequence[Column | str]


def top_k(rows: DataFrame, keys: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based `rank` column.

    Spark limits each group to `k` rows per map task before the shuffle, so skewed groups are safe.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate. `resume` combines the result from preceding partitions with the partition-local value."""

    value: Column
    aggregate: Callable[[Column], Column]
    resume: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda offset, local_sum: F.coalesce(offset, F.lit(0)) + local_sum
    )


def running_count() -> RunningAggregate:
    return running_sum(F.lit(1))


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


def with_running_aggregates(
    rows: DataFrame, keys: Sequence[str], order: Order, **totals: RunningAggregate
) -> DataFrame:
    """Add running aggregates, up to and including each row, within groups of non-null `keys`.

    A plain window is used only if every group fits in one task.
    Without keys, the whole table is one group.
    """
    keys = list(keys)
    if keys:
        rows = materialize_if_shuffled(rows)
        if groups_fit_tasks(rows, keys):
            return _aggregate_over_window(rows, keys, order, totals)
    return _aggregate_over_range_partitions(rows, keys, order, totals)


def _aggregate_over_window(
    rows: DataFrame, keys: list[str], order: Order, totals: dict[str, RunningAggregate]
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.withColumns(
        {name: agg.aggregate(agg.value).over(window) for name, agg in totals.items()}
    )


def _aggregate_over_range_partitions(
    rows: DataFrame, keys: list[str], order: Order, totals: dict[str, RunningAggregate]
) -> DataFrame:
    """Aggregate within evenly sized range partitions, then combine with the results of preceding partitions."""
    partitioned_df = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = ["_range", *keys]
    partials_df = partitioned_df.groupBy(*range_keys).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in totals.items()]
    )

    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix = F.struct(
        *[
            agg.aggregate(F.col(name)).over(prefix_window).alias(name)
            for name, agg in totals.items()
        ]
    )
    # At most one group spans each partition boundary, so this table has fewer rows than there are shuffle partitions.
    prefixes_df = (
        partials_df.select(
            *range_keys,
            prefix.alias("_carry"),
            F.count("*").over(prefix_window).alias("_predecessors")
        )
        .filter(F.col("_predecessors") > 0)
        .drop("_predecessors")
    )
    joined_df = _aggregate_over_window(partitioned_df, range_keys, order, totals).join(
        F.broadcast(prefixes_df), range_keys, "left"
    )
    combined_cols = [
        agg.resume(F.col("_carry")[name], F.col(name)).alias(name)
        for name, agg in totals.items()
    ]
    return joined_df.select(*rows.columns, *combined_cols)

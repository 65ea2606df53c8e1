"""Pack narrow rows into array bundles, which are much faster to transfer to Python than individual rows."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmatch.scaling.limits import estimate_task_count

# High enough to balance load across tasks, and low enough to avoid sort-based aggregation.
BUNDLES_PER_TASK = 48
# A task holds all its bundles in memory, so row counts are multiplied by this factor when sizing tasks.
ROW_WEIGHT = 2
MIN_BUNDLE_ROWS = 1000


def bundled(rows: DataFrame, key: str, n_rows: float) -> DataFrame:
    """Group rows into bundles by a hash of `key`, with one array per column. `n_rows` is the estimated input count.

    All rows for a key go to the same bundle and must fit in one task. Rows containing a null are dropped.
    """
    n_tasks = estimate_task_count(rows.sparkSession, ROW_WEIGHT * n_rows)
    n_bundles = max(
        n_tasks, min(n_tasks * BUNDLES_PER_TASK, int(n_rows / MIN_BUNDLE_ROWS))
    )
    bundle_id = F.pmod(F.xxhash64(key), F.lit(n_bundles))
    non_null_df = reduce(
        lambda df, name: df.filter(F.col(name).isNotNull()), rows.columns, rows
    )
    grouped = non_null_df.repartition(n_tasks, bundle_id).groupBy(bundle_id)
    return grouped.agg(
        *[F.collect_list(name).alias(name) for name in rows.columns]
    ).select(*rows.columns)

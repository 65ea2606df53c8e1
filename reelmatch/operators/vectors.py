"""Factor vector validation, rating prediction and top-k item recommendation."""

import math

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmatch.functions.scores import round_score
from reelmatch.functions.vectors import dot, is_valid_vector
from reelmatch.kernels.arrays import item_vectors
from reelmatch.kernels.search import top_k_items
from reelmatch.scaling.joins import join_lookup
from reelmatch.scaling.limits import (
    BROADCAST_BYTES,
    MAX_ROWS_PER_TASK,
    WORD_BYTES,
    estimate_task_count,
)
from reelmatch.scaling.ordering import top_k
from reelmatch.sources.literals import literal_frame

DEFAULT_RANK = 10
TOP_ITEMS_SCHEMA = "user_id long, rank int, item_id long, score double"

# Processing one shuffled row costs about as much as this many dot products in a matrix multiplication.
SCORES_PER_ROW = 2000
# Minimum memory budget for a catalog shard, even if the broadcast limit is set lower.
MIN_SHARD_BYTES = 1 << 18


def filter_valid_vectors(vectors: DataFrame, rank: int = DEFAULT_RANK) -> DataFrame:
    """Keep only the vectors that consist of exactly `rank` finite values."""
    return vectors.filter(is_valid_vector("features", rank))


def estimate_vector_bytes(n_vectors: int, dim: int) -> int:
    return n_vectors * (dim + 1) * WORD_BYTES


def broadcast_item_vectors(items: DataFrame, dim: int) -> Broadcast:
    """Broadcast item vectors as (sorted ids, matrix). Callers must first check the size with `estimate_vector_bytes`."""
    return items.sparkSession.sparkContext.broadcast(
        item_vectors(items.select("item_id", "features").toArrow(), dim)
    )


def with_vectors(
    rows: DataFrame, users: DataFrame, items: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `user_features` and `item_features`. Users are joined first, since that join may need a shuffle."""
    for key, vectors, name in (
        ("user_id", users, "user_features"),
        ("item_id", items, "item_features"),
    ):
        rows = join_lookup(
            rows, vectors.select(key, F.col("features").alias(name)), key, how
        )
    return rows


def predict(
    rows: DataFrame,
    users: DataFrame,
    items: DataFrame,
    rank: int = DEFAULT_RANK,
    digits: int | None = 1,
    keep_cold: bool = False,
) -> DataFrame:
    """Add the unclipped dot product as `prediction`. Rows missing a vector are dropped, or get null if `keep_cold`."""
    prediction = round_score(dot("user_features", "item_features", rank), digits).alias(
        "prediction"
    )
    return with_vectors(rows, users, items, "left" if keep_cold else "inner").select(
        *rows.columns, prediction
    )


def recommend_top_items(
    users: DataFrame,
    items: DataFrame,
    rank: int = DEFAULT_RANK,
    k: int = 10,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Return each user's exact top `k` items as (user_id, rank, item_id, score), breaking ties by lower item id.

    The (user_id, item_id) pairs in `exclude` are removed before ranking, so they do not count towards `k`.
    Candidate scores are computed as small matrices within tasks rather than materialized as rows. Item vectors
    are broadcast if they fit; a larger catalog is split into shards that are searched separately.
    """
    spark = users.sparkSession
    users = users.select("user_id", "features")
    items = items.select("item_id", "features")
    n_users, n_items = users.count(), items.count()
    if not n_users or not n_items:
        return literal_frame(spark, [], TOP_ITEMS_SCHEMA)
    if exclude is not None:
        exclude = join_lookup(
            exclude.select("user_id", "item_id"),
            items.select("item_id"),
            "item_id",
            "semi",
        )
    if estimate_vector_bytes(n_items, rank) > BROADCAST_BYTES.of(spark):
        return _search_shards(users, items, exclude, rank, k, n_users, n_items)

    items_broadcast = broadcast_item_vectors(items, rank)

    def search_partition(batches):
        for batch in batches:
            yield from top_k_items(batch, items_broadcast.value, k)

    n_tasks = estimate_task_count(spark, n_users * (k + n_items / SCORES_PER_ROW))
    return _partition_with_exclusions(users, exclude, ["user_id"], n_tasks).mapInArrow(
        search_partition, TOP_ITEMS_SCHEMA
    )


def _partition_with_exclusions(
    users: DataFrame, exclude: DataFrame | None, keys: list[str], n_tasks: int
) -> DataFrame:
    """Repartition users by `keys` and add their excluded item ids as `seen`, at most one shard's worth per row."""
    users = users.repartition(n_tasks, *keys)
    empty_array = F.array().cast("array<long>")
    if exclude is None:
        return users.withColumn("seen", empty_array)
    seen_items = exclude.groupBy(*keys).agg(F.collect_set("item_id").alias("seen"))
    return users.join(seen_items.hint("merge"), keys, "left").withColumn(
        "seen", F.coalesce("seen", empty_array)
    )


def _hash_partition_id(n_partitions: int, key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _search_shards(
    users: DataFrame,
    items: DataFrame,
    exclude: DataFrame | None,
    rank: int,
    k: int,
    n_users: int,
    n_items: int,
) -> DataFrame:
    """Score every user block against every item shard, then merge the per-shard results into each user's top `k`."""
    spark = users.sparkSession
    n_shards = math.ceil(
        estimate_vector_bytes(n_items, rank)
        / max(BROADCAST_BYTES.of(spark), MIN_SHARD_BYTES)
    )
    n_tasks = estimate_task_count(
        spark, n_users * (k * n_shards + n_items / SCORES_PER_ROW)
    )
    n_blocks = math.ceil(
        max(n_users * k / MAX_ROWS_PER_TASK.of(spark), n_tasks / n_shards)
    )

    if exclude is not None:
        exclude = exclude.withColumn("shard", _hash_partition_id(n_shards, "item_id"))
    blocks = _partition_with_exclusions(
        users.withColumn("shard", _explode_partition_ids(n_shards)),
        exclude,
        ["user_id", "shard"],
        n_tasks,
    )
    blocks = blocks.withColumn("block", _hash_partition_id(n_blocks, "user_id"))
    shards = items.withColumn(
        "shard", _hash_partition_id(n_shards, "item_id")
    ).withColumn("block", _explode_partition_ids(n_blocks))
    empty_result = literal_frame(spark, [], TOP_ITEMS_SCHEMA).toArrow()

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return empty_result
        vectors = item_vectors(shard, rank)
        return pa.Table.from_batches(
            [
                result
                for batch in block.to_batches()
                for result in top_k_items(batch, vectors, k)
            ]
        )

    group_keys = ["block", "shard"]
    blocks, shards = (
        df.repartition(n_tasks, *group_keys).groupBy(*group_keys)
        for df in (blocks, shards)
    )
    candidates = blocks.cogroup(shards).applyInArrow(search_shard, TOP_ITEMS_SCHEMA)
    return top_k(candidates, ["user_id"], [F.desc("score"), "item_id"], k)

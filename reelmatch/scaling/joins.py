"""Joins of a large, possibly skewed table to a lookup table with few rows per key."""

import math
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmatch.scaling.limits import MAX_ROWS_PER_TASK, fits_broadcast
from reelmatch.scaling.scratch import materialize, materialize_if_shuffled
from reelmatch.sources.literals import literal_frame

KEY_BUCKETS = 1 << 16
# A key bucket is hot if it exceeds both the per-task row limit and this multiple of the average bucket size.
HOT_KEY_FACTOR = 4
# The Bloom filter uses one 64-bit word per four keys, capped at 32 MiB of broadcast rows.
BLOOM_KEYS_PER_WORD = 4
MAX_BLOOM_WORDS = 1 << 21
BLOOM_NUM_HASHES = 3

Join = Callable[..., DataFrame]


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join without concentrating a hot key of `facts` in a single task.

    `lookup` is scanned first to measure its size, so pass a stored or materialized table, not an expensive plan.
    """
    return choose_join_strategy(lookup)(facts, lookup, on, how)


def choose_join_strategy(lookup: DataFrame, key_rows: DataFrame | None = None) -> Join:
    """Choose a broadcast or salted join based on the size of `lookup`. Call once before a loop to avoid remeasuring.

    See `salted_join` for `key_rows`.
    """
    return (
        _broadcast_join
        if fits_broadcast(lookup)
        else partial(salted_join, key_rows=key_rows)
    )


def _broadcast_join(
    facts: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    return facts.join(F.broadcast(lookup), on, how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "inner",
    key_rows: DataFrame | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys across tasks and replicates their lookup rows for each salt.

    Keys are counted in a fixed number of hash buckets, so skew detection shuffles very little data
    and the salt table has at most `KEY_BUCKETS` rows. Pass precomputed counts as `key_rows`, with a subset of the
    join keys and `n_rows`; `facts` is then read only once and never materialized. `n_tasks` prevents Spark
    from coalescing small partitions, for joins whose output is much larger than their input.
    """

    def sort_merge_join(
        left: DataFrame, right: DataFrame, columns: list[str]
    ) -> DataFrame:
        if n_tasks:
            left, right = (
                side.repartition(n_tasks, *columns) for side in (left, right)
            )
        return left.join(right.hint("merge"), columns, how)

    spark = facts.sparkSession
    join_keys = [on] if isinstance(on, str) else on
    if key_rows is None:
        facts = materialize_if_shuffled(facts)
        key_rows = facts.select(*join_keys, F.lit(1).alias("n_rows"))
    hash_cols = [
        F.col(key).cast(facts.schema[key].dataType)
        for key in join_keys
        if key in key_rows.columns
    ]
    bucket = F.pmod(F.xxhash64(*hash_cols), F.lit(KEY_BUCKETS))
    bucket_sizes = key_rows.groupBy(bucket).agg(F.sum("n_rows")).collect()
    max_task_rows = MAX_ROWS_PER_TASK.of(spark)
    skew_threshold = max(
        max_task_rows,
        HOT_KEY_FACTOR * sum(size for _, size in bucket_sizes) / KEY_BUCKETS,
    )
    hot_buckets = [
        (bucket_id, math.ceil(size / max_task_rows))
        for bucket_id, size in bucket_sizes
        if size > skew_threshold
    ]
    if not hot_buckets:
        return sort_merge_join(facts, lookup, join_keys)

    salt_counts = F.broadcast(
        literal_frame(spark, hot_buckets, "_bucket long, _salts long")
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    # Hash the partition ID to spread exact duplicates. Like the ID columns, it is stable across task retries.
    salt_hash = F.xxhash64(
        F.spark_partition_id(),
        *[name for name, dtype in facts.dtypes if dtype == "bigint"]
    )
    salted_facts = facts.withColumn("_bucket", bucket).join(
        salt_counts, "_bucket", "left"
    )
    salted_facts = salted_facts.select(
        *facts.columns, F.pmod(salt_hash, n_salts).alias("_salt")
    )
    # Cast the lookup keys, since equal values only have the same hash when their types match.
    cast_lookup = lookup.withColumns(
        {key: F.col(key).try_cast(facts.schema[key].dataType) for key in join_keys}
    )
    salted_lookup = cast_lookup.withColumn("_bucket", bucket).join(
        salt_counts, "_bucket", "left"
    )
    salted_lookup = salted_lookup.select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_salt")
    )
    return sort_merge_join(salted_facts, salted_lookup, [*join_keys, "_salt"]).drop(
        "_salt"
    )


def apply_bloom_filter(
    facts: DataFrame, lookup: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Filter `facts` to the keys in `lookup` without shuffling it. The result may include false positives."""
    return split_by_bloom_filter(facts, lookup, join_keys)[0]


def bloom_anti_join(
    facts: DataFrame, lookup: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Run an anti join optimized for few matches. Scans `facts` more than once, but shuffles only candidate rows."""
    if fits_broadcast(lookup):
        return _broadcast_join(facts, lookup, join_keys, "anti")
    candidates_df, unmatched_df = split_by_bloom_filter(facts, lookup, join_keys)
    return salted_join(candidates_df, lookup, join_keys, "anti").unionByName(
        unmatched_df
    )


def split_by_bloom_filter(
    facts: DataFrame, lookup: DataFrame, join_keys: list[str]
) -> list[DataFrame]:
    """Split `facts` into rows that may have a matching key in `lookup` and rows that definitely do not."""
    n_words = min(lookup.count() // BLOOM_KEYS_PER_WORD + 1, MAX_BLOOM_WORDS)
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(facts.schema[key].dataType) for key in join_keys]
    )
    word_index = (F.shiftrightunsigned(key_hash, 32) % n_words).alias("_word")
    bit_offsets = [
        F.shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BLOOM_NUM_HASHES)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in bit_offsets
    ]
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_df = lookup.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    probed_df = facts.withColumn("_word", word_index).join(
        F.broadcast(materialize(bloom_df)), "_word", "left"
    )
    might_match = F.coalesce(F.col("_bits").bitwiseAND(mask) == mask, F.lit(False))
    return [
        probed_df.filter(condition).select(*facts.columns)
        for condition in (might_match, ~might_match)
    ]

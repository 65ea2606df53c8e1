"""Table sinks that apply each batch of changes exactly once, tracked by batch ID."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmatch.scaling.joins import join_lookup, apply_bloom_filter
from reelmatch.scaling.limits import MAX_ROWS_PER_TASK, Limit, fits_broadcast
from reelmatch.scaling.scratch import materialize
from reelmatch.sources.literals import literal_frame
from reelmatch.sources.stored import Commit, PendingCommit, StoredTable

# Once a keyed table has this many active commits, a new batch is compacted with recent ones that are not much larger.
MAX_COMMITS = Limit("spark.reelmatch.maxCommits", 16)
COMPACTION_SIZE_RATIO = 2
# The row count of the initial load is estimated by sampling one of this many buckets.
SAMPLED_BUCKETS = 64
# Stored rows are bucketed without a shuffle, unless that would average more files per bucket than this.
MAX_FILES_PER_BUCKET = 64

MergeFunction = Callable[[DataFrame], DataFrame]


def merge_by_latest(keys: Sequence[str], order_cols: Sequence[str]) -> MergeFunction:
    """Return a merge function that keeps the latest row per key, ordered by `order_cols`."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
        latest_df = df.groupBy(*keys).agg(
            F.max(F.struct(*order_cols, *value_cols)).alias("latest")
        )
        return latest_df.select(*keys, "latest.*").select(*df.columns)

    return merge


def merge_by_sum(keys: Sequence[str], count_col: str) -> MergeFunction:
    """Return a merge function that sums signed deltas per key and drops keys whose `count_col` is not positive."""

    def merge(df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in df.columns if name not in keys]
        return df.groupBy(*keys).agg(*sum_exprs).filter(F.col(count_col) > 0)

    return merge


class AppendOnlyTable:
    """An idempotent, append-only sink. Existing data is never rewritten, and reapplying a batch is a no-op."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._stored = StoredTable(spark, path)
        self._schema = schema

    def next_batch(self) -> int:
        return self._stored.next_version()

    def has_batch(self, batch_id: int) -> bool:
        if batch_id > self.next_batch():
            raise ValueError(
                f"{self._stored.path} has missed the batches from {self.next_batch()} to {batch_id - 1}"
            )
        return batch_id < self.next_batch()

    def apply(self, batch_id: int, df: DataFrame) -> None:
        if not self.has_batch(batch_id):
            self._write(df.to(StructType.fromDDL(self._schema)))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally as it was prior to batch `before`, for replaying that batch after a restart."""
        return (
            self._stored.read(before)
            if self._stored.exists() and before != 0
            else self._no_rows()
        )

    def _write(self, df: DataFrame) -> None:
        self._stored.append(df)

    def _no_rows(self) -> DataFrame:
        return literal_frame(self._stored.spark, [], self._schema)


class MergeOnReadTable(AppendOnlyTable):
    """A sink for keyed changes, which `merge` combines at read time. Batch 0 must already be merged.

    A commit that exceeds the per-task row limit is partitioned by a hash of the `bucket_by` column, so key lookups
    can prune partitions. Small commits are compacted periodically, but a commit is rewritten only together with
    at least half as many newer rows, so write cost scales with batch size rather than table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFunction,
        bucket_by: str,
    ):
        super().__init__(spark, path, schema)
        self._merge = merge
        self._bucket_by = StructType.fromDDL(schema)[bucket_by]

    def start_from(self, df: DataFrame) -> None:
        """Apply batch 0, sampling its size to avoid writing it twice. `df` should be cheap to filter by key."""
        if not self.has_batch(0):
            expected_rows = (
                df.filter(self._bucket(SAMPLED_BUCKETS) == 0).count() * SAMPLED_BUCKETS
            )
            self._write(df.to(StructType.fromDDL(self._schema)), expected_rows)

    def n_parts(self, before: int | None = None) -> int:
        return len(self._stored.commits(before))

    def unmerged(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read unmerged changes, optionally filtered to the distinct keys in `only`, which must include `bucket_by`."""
        commits = self._stored.commits(before)
        if only is None or not commits:
            return self._scan(commits)
        max_buckets = max(commit.note["buckets"] for commit in commits)
        buckets_df = only.select(self._bucket(max_buckets)).distinct()
        df = self._scan(
            commits,
            [bucket for (bucket,) in buckets_df.collect()] if max_buckets > 1 else None,
        )
        if not fits_broadcast(only):
            df = apply_bloom_filter(df, only, only.columns)
        return join_lookup(df, only, only.columns, "semi").select(*df.columns)

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        df = self.unmerged(before, only)
        return self._merge(df) if self.n_parts(before) > 1 else df

    def base_and_changes(
        self, before: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the oldest active commit (one per key) and all subsequent changes."""
        commits = self._stored.commits(before)
        return self._scan(commits[-1:]), self._scan(commits[:-1])

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(
            F.xxhash64(F.col(self._bucket_by.name).cast(self._bucket_by.dataType)),
            F.lit(n_buckets),
        )

    def _scan(
        self, commits: Sequence[Commit], bucket_ids: list[int] | None = None
    ) -> DataFrame:
        """Scan `commits`, optionally pruning partitions to `bucket_ids`.

        Bucket counts are powers of two, so an ID for the largest count maps to one bucket in every other commit.
        """
        spark = self._stored.spark
        path = self._stored.path
        unbucketed_paths = [
            f"{path}/{commit.folder}"
            for commit in commits
            if commit.note["buckets"] == 1
        ]
        scans = [
            (
                spark.read.schema(self._schema).parquet(*unbucketed_paths)
                if unbucketed_paths
                else self._no_rows()
            )
        ]
        for commit in commits:
            if (n_buckets := commit.note["buckets"]) > 1:
                df = spark.read.schema(f"{self._schema}, bucket long").parquet(
                    f"{path}/{commit.folder}"
                )
                if bucket_ids is not None:
                    df = df.filter(
                        F.col("bucket").isin(
                            {bucket % n_buckets for bucket in bucket_ids}
                        )
                    )
                scans.append(df.drop("bucket"))
        return reduce(DataFrame.unionByName, scans)

    def _n_buckets(self, n_rows: int) -> int:
        return 1 << (n_rows // MAX_ROWS_PER_TASK.of(self._stored.spark)).bit_length()

    def _draft(
        self, df: DataFrame, n_buckets: int, shuffle: bool = True
    ) -> PendingCommit:
        """Stage `df` for commit. Buckets are sorted by key, which shrinks the files and later shuffles on that key."""
        if n_buckets == 1:
            return self._stored.draft(df)
        df = df.withColumn("bucket", self._bucket(n_buckets))
        df = df.hint("rebalance", "bucket") if shuffle else df
        return self._stored.draft(
            df.sortWithinPartitions("bucket", self._bucket_by.name), ("bucket",)
        )

    def _write(self, df: DataFrame, expected_rows: int = 0) -> None:
        """Stage and commit a batch, rewriting the staged files only if compaction or bucketing is needed."""
        spark = self._stored.spark
        commits = self._stored.commits()
        n_buckets = self._n_buckets(expected_rows)
        pending = self._draft(df, n_buckets)
        df = spark.read.schema(self._schema).parquet(pending.folder.path).drop("bucket")
        n_rows, to_compact = df.count(), []
        for commit in commits if len(commits) >= MAX_COMMITS.of(spark) else []:
            if commit.note["rows"] > COMPACTION_SIZE_RATIO * n_rows:
                break
            to_compact.append(commit)
            n_rows += commit.note["rows"]
        if to_compact:
            df = df.unionByName(self._scan(to_compact))
        if to_compact and to_compact == commits:
            df = materialize(self._merge(df).to(StructType.fromDDL(self._schema)))
            n_rows = df.count()

        if to_compact or n_buckets == 1 < self._n_buckets(n_rows):
            n_buckets = self._n_buckets(n_rows)
            output_files = df.select(
                F.spark_partition_id(), self._bucket(n_buckets)
            ).distinct()
            needs_shuffle = (
                n_buckets > 1
                and output_files.count() > n_buckets * MAX_FILES_PER_BUCKET
            )
            previous_pending = pending
            pending = self._draft(df, n_buckets, shuffle=needs_shuffle)
            previous_pending.folder.remove()
        n_replaced = (
            self.next_batch() - to_compact[-1].version + to_compact[-1].absorbed
            if to_compact
            else 0
        )
        self._stored.publish(
            pending, {"rows": n_rows, "buckets": n_buckets}, absorbed=n_replaced
        )
        if to_compact:
            # Retain the commits just compacted, for in-flight readers and for a replay of this batch.
            self._stored.discard_superseded(keep_previous=True)

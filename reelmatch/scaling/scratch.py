"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from reelmatch.filesystem import RunDirectory

_run_folders: dict[tuple[str, str], RunDirectory] = {}
_scope: ContextVar[RunDirectory | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_temp_root()


@cache
def _local_temp_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='reelmatch-')}"


def _get_scratch_folder(spark: SparkSession) -> RunDirectory:
    if scoped_folder := _scope.get():
        return scoped_folder
    root = get_checkpoint_root(spark)
    run_key = (spark.sparkContext.applicationId, root)
    if run_key not in _run_folders:
        folder = RunDirectory(spark, root, "reelmatch-scratch")
        folder.remove_at_exit()
        _run_folders[run_key] = folder
    return _run_folders[run_key]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path accessible to all executors. It is cleaned up with the other intermediate tables."""
    return f"{_get_scratch_folder(spark).path}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to temporary Parquet files and read them back, to avoid recomputing a reused DataFrame."""
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_if_shuffled(rows: DataFrame) -> DataFrame:
    """Materialize `rows` if its physical plan contains a shuffle; otherwise return it unchanged."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return materialize(rows) if re.search(r"\bExchange\b", plan) else rows


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized inside the block when it exits, rather than at application exit."""
    folder = RunDirectory(spark, _get_scratch_folder(spark).path, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed from their lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()

"""Test helpers for comparing results, running reference SQL and writing small input tables."""

import importlib
import importlib.util
import io
import itertools
import math
from collections.abc import Iterable
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from reelmatch import filesystem
from reelmatch.plans.registry import JOBS
from reelmatch.sources.literals import literal_frame
from reelmatch.sources.schemas import SCHEMAS, get_declared_schema

# Low thresholds that force the large-scale query plans, even on tiny tables.
LARGE_SCALE_SETTINGS = {
    "spark.reelmatch.broadcastBytes": 0,
    "spark.reelmatch.taskRows": 150,
    "spark.reelmatch.historyBlock": 8,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
}


@contextmanager
def settings(spark: SparkSession, values: dict):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job_name.upper(), None
    )


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    f"{path}/*.parquet" if path.is_dir() else str(path)
                ).create_view(table)
        return connection.sql(query).to_arrow_table()


def write_rows(path: Path, table: str, rows: Iterable[tuple]) -> None:
    """Write rows to a single Parquet file. Tuples must follow the input table's declared column order."""
    schema = get_declared_schema(table)
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    for table, rows in tables.items():
        write_rows(folder / f"{table}.parquet", table, rows)
    return str(folder)


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return 2, tuple(map(_sort_key, value))
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, round(value, 6))
    return 2, value


def rows_of(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return the rows as a sorted list of tuples, converting arrays and structs to tuples too."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist()
    return sorted(map(_normalize_value, result), key=_sort_key)


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (float, int)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance**2
        )
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a relative tolerance."""
    actual = rows_of(actual)
    expected = rows_of(expected)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or _is_close(
            row, expected_row, tolerance
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, job_name: str, data_dir: str | Path) -> int:
    """Assert that a job's schema and rows match its reference SQL, and return the row count."""
    actual = result.toArrow()
    expected = run_sql(get_reference_sql(job_name), data_dir)
    assert actual.column_names == expected.column_names
    for field, expected_field in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_nested(field.type) or field.type == expected_field.type
        ), f"{field} is not {expected_field}"
    assert_same_rows(actual, expected)
    return len(expected)


def collect_vectors(df: DataFrame) -> dict[int, np.ndarray]:
    """Collect the `features` vectors into a dictionary keyed by the ID in the first column."""
    return {row[0]: np.array(row.features) for row in df.collect()}


def assert_same_vectors(actual: dict, expected: dict, tolerance: float = 1e-8) -> None:
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected], list(expected.values()), atol=tolerance
    )


class SimulatedCrash(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stop_at_commit(table: str, after: int = 0):
    """Inject and expect a crash after a commit to `table` writes its files but before it is published."""
    original_publish = filesystem.publish_text
    remaining_commits = itertools.count(after, -1)

    def publish_or_crash(spark, path, text):
        if f"/{table}/_commits/" in path and next(remaining_commits) <= 0:
            raise SimulatedCrash("planned stop")
        original_publish(spark, path, text)

    with patch.object(filesystem, "publish_text", publish_or_crash), pytest.raises(
        Exception, match="planned stop"
    ):
        yield


def list_commit_files(folder: Path) -> set[Path]:
    return {path.relative_to(folder) for path in folder.glob("**/_commits/*.json")}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def max_task_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, with AQE disabled so small ones are not coalesced."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        partition_sizes = [
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        ]
    return max(partition_sizes) / sum(partition_sizes)


def ratings_frame(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return literal_frame(spark, list(rows), "user_id long, item_id long, rating double")

"""Tests for shuffle size and memory usage during training as the number of ratings grows."""

import tracemalloc

import numpy as np
import pyarrow as pa

from reelmatch.kernels.arrays import matrix_to_lists
from reelmatch.operators import least_squares
from reelmatch.operators.als import fit_als
from reelmatch.operators.least_squares import Solver
from tests.support import assert_same_vectors, get_query_plan, settings, collect_vectors


def generate_ratings(spark, n_ratings):
    """Generate synthetic ratings over 50 items, with ten ratings per user."""
    columns = (
        "id div 10 AS user_id",
        "id % 50 AS item_id",
        "1D + id % 7 / 2 AS rating",
        "int(id % 3) AS fold",
    )
    return spark.range(0, n_ratings, 1, 20).selectExpr(*columns)


def test_training_task_peak_memory_does_not_scale_with_input_size():
    item_ids = matrix_to_lists(np.tile(np.arange(50), (1000, 1)))
    ratings = matrix_to_lists(np.ones((1000, 50)))
    histories = pa.record_batch(
        {"user_id": range(1000), "item_ids": item_ids, "ratings": ratings}
    )

    def measure_peak_bytes(n_batches):
        tracemalloc.start()
        try:
            list(
                Solver().tasks.sum_item_equations(
                    [histories] * n_batches, (np.arange(50), np.ones((50, 10)))
                )
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(60) < 1.5 * measure_peak_bytes(10)


def test_item_equations_are_preaggregated_in_few_tasks_without_sorting(spark):
    ratings = generate_ratings(spark, 4000)
    solver = Solver()
    users = spark.range(390).selectExpr(
        "id AS user_id", "transform(sequence(1, 10), n -> sin(n * id)) AS features"
    )
    with settings(spark, {"spark.reelmatch.equationBytes": 0}):
        expected = collect_vectors(
            solver.solve(solver.shares(ratings, users, "item_id"), "item_id")
        )
    partial_sums = solver.shares(ratings, users, "item_id")
    assert (
        "Sort" not in get_query_plan(partial_sums)
        and partial_sums.count() <= 50 * spark.sparkContext.defaultParallelism
    )
    assert_same_vectors(
        collect_vectors(solver.solve(partial_sums, "item_id")), expected
    )


def test_training_task_receives_one_packed_row_per_batch(spark, monkeypatch):
    original_unpack = least_squares.unpack_histories

    def unpack_with_size_check(packed_batches):
        for batch in packed_batches:
            if len(batch) > 1:
                raise MemoryError(f"{len(batch)} packs at once")
            yield from original_unpack([batch])

    monkeypatch.setattr(least_squares, "unpack_histories", unpack_with_size_check)
    assert fit_als(generate_ratings(spark, 20_000), sweeps=1).users.count() == 2000

"""Tests for backtesting on one shared copy of the user histories and for ALS sweeps over pre-stacked ratings."""

import calendar
import random
import tracemalloc
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from reelmatch.kernels import replay, stacks
from reelmatch.kernels.arrays import matrix_to_lists
from reelmatch.operators import backtest, least_squares, vectors
from reelmatch.operators.least_squares import Solver
from reelmatch.sources.tables import read_table
from tests.support import assert_same_rows, rows_of, write_tables

YEARS = [2019, 2022]


@pytest.fixture(scope="module")
def submitted(spark, tmp_path_factory):
    """Generate synthetic ratings with many revisions, introducing new users and items over the years."""
    rng, rows = random.Random(3), []
    for _ in range(900):
        user, item = rng.randrange(40), rng.randrange(24)
        year = rng.randint(2017 + max(user // 5, item // 3), 2024)
        ts = (
            None
            if rng.random() < 0.02
            else calendar.timegm((year, rng.choice([1, 7]), 1, 0, 0, 0))
        )
        rows.append((user << 33, item - 5, rng.choice([0.5, 2.0, 3.25, 5.0]), ts))
    return read_table(
        spark, write_tables(tmp_path_factory.mktemp("revised"), ratings=rows), "ratings"
    )


def test_backtest_shuffles_by_user_once_and_matches_join_based_scoring(
    submitted, monkeypatch
):
    with monkeypatch.context() as patch:
        solver, return_values = Solver(), iter([False])
        patch.setattr(solver, "items_fit_tasks", lambda *_: next(return_values, True))
        patch.setattr(backtest, "Solver", lambda: solver)
        expected = rows_of(backtest.yearly_backtest(submitted, YEARS))
    assert all(0 < n_scored < n_test for _, _, n_test, n_scored, *_ in expected)

    shuffle_spy = Mock(wraps=least_squares.bundled)
    monkeypatch.setattr(least_squares, "bundled", shuffle_spy)
    monkeypatch.delattr(vectors, "with_vectors")
    assert_same_rows(backtest.yearly_backtest(submitted, YEARS), expected)
    assert shuffle_spy.call_count == 1


def test_as_of_returns_latest_revision_regardless_of_input_order():
    histories = pa.record_batch(
        {
            "user_id": [1, 2, 3],
            "item_ids": [[5, 5, 5, 7], [7, 7], [7]],
            "ratings": [[3.0, 1.0, 2.0, 4.0], [1.5, 2.5], [5.0]],
            "years": [[2023, 2020, 2021, 2020], [2024, 2023], [2022]],
        }
    )
    (snapshot,) = replay.as_of([histories], 2022)
    assert snapshot.to_pydict() == {
        "user_id": [1, 3],
        "item_ids": [[5, 7], [7]],
        "ratings": [[2.0, 4.0], [5.0]],
    }
    assert not list(replay.as_of([histories], 2019))


@pytest.mark.parametrize("size", [3, 255, 256, 257])
def test_sweep_over_packed_layouts_gives_same_results_without_restacking(
    size, monkeypatch
):
    rng = np.random.default_rng(size)
    tasks = Solver().tasks
    item_ids = [
        np.sort(rng.choice(size, length + 1, replace=False))
        for length in rng.permutation(size)
    ]
    ratings = [rng.uniform(0.5, 5, len(user_items)) for user_items in item_ids]
    histories = [
        pa.record_batch(
            {"user_id": range(size), "item_ids": item_ids, "ratings": ratings}
        )
    ]
    items = np.arange(size), rng.normal(size=(size, 10))
    users = list(tasks.solve_users(histories, items))
    sums = list(tasks.sum_item_equations(histories, items))
    packed_layouts = list(tasks.pack_layouts(histories, size))
    monkeypatch.delattr(stacks, "padded_groups")
    assert (
        list(tasks.solve_layouts(stacks.unpack_layouts(packed_layouts), items)) == users
    )
    assert list(tasks.sum_layouts(stacks.unpack_layouts(packed_layouts), items)) == sums


def test_stacking_and_sweep_peak_memory_does_not_grow_with_input_size():
    item_ids = matrix_to_lists(np.tile(np.arange(50), (1000, 1)))
    ratings = matrix_to_lists(np.ones((1000, 50)))
    histories = pa.record_batch(
        {"user_id": range(1000), "item_ids": item_ids, "ratings": ratings}
    )
    tasks = Solver().tasks

    def measure_peak_bytes(n_batches):
        tracemalloc.start()
        try:
            layouts = stacks.unpack_layouts(
                tasks.pack_layouts([histories] * n_batches, 50)
            )
            list(tasks.sum_layouts(layouts, (np.arange(50), np.ones((50, 10)))))
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(150) < 1.2 * measure_peak_bytes(30)

"""Versioned rating histories, which let every backtest year train and score on a single copy of the data.

The schema is (user_id, item_ids, ratings, years). A revision is effective from the start of its year until superseded.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmatch.kernels.arrays import ItemVectors, lists_to_matrix
from reelmatch.kernels.ridge import RidgeTasks
from reelmatch.kernels.stacks import STACK_ROWS

Batches = Iterable[pa.RecordBatch]


def as_of(histories: Batches, year: int) -> Batches:
    """Yield a (user_id, item_ids, ratings) snapshot as of the start of `year`, dropping users with no ratings."""
    for batch in histories:
        yield from _filter_histories(batch, _train_test_masks(batch, year)[0])


def year_errors(
    histories: Batches, items: ItemVectors, year: int, tasks: RidgeTasks
) -> Batches:
    """Fit user factors as of `year`, then score the ratings in effect (train) and those new during the year (test).

    Yields partial counts and sums of squared errors for both sets. Rows also include the mean of the scored test
    ratings and their sum of squared deviations (`spread`), which give the error of any constant prediction.
    """
    item_ids, item_matrix = items
    for batch in tasks.chunks(histories, items):
        train, test = _train_test_masks(batch, year)
        user_idx, ratings = (
            pc.list_parent_indices(batch["ratings"]).to_numpy(),
            batch["ratings"].flatten().to_numpy(),
        )
        item_idx = (
            pc.index_in(batch["item_ids"].flatten(), pa.array(item_ids))
            .fill_null(-1)
            .to_numpy()
        )
        is_known_user = np.bincount(user_idx[train], minlength=len(batch)) > 0
        # Use single precision to match the vectors of a trained model.
        user_matrix = np.zeros((len(batch), item_matrix.shape[1]), np.float32)
        for user_factors in tasks.solve_users(_filter_histories(batch, train), items):
            user_matrix[is_known_user] = lists_to_matrix(
                user_factors["features"], item_matrix.shape[1]
            )
        scored = test & is_known_user[user_idx] & (item_idx >= 0)
        train_sse, test_sse = (
            _sum_squared_errors(
                user_matrix, item_matrix, user_idx[mask], item_idx[mask], ratings[mask]
            )
            for mask in (train, scored)
        )
        mean = ratings[scored].mean() if scored.any() else 0.0
        stats = {"n_train": train.sum(), "n_test": test.sum(), "n_scored": scored.sum()}
        stats |= {
            "train_total": ratings[train].sum(),
            "train_squares": train_sse,
            "squares": test_sse,
        }
        yield pa.RecordBatch.from_pylist(
            [stats | {"mean": mean, "spread": np.square(ratings[scored] - mean).sum()}]
        )


def _train_test_masks(
    histories: pa.RecordBatch, year: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of revisions effective at the start of `year` (train) and, for new pairs, at its end (test)."""
    item_ids, years = (
        histories[name].flatten().to_numpy() for name in ("item_ids", "years")
    )
    user_idx = pc.list_parent_indices(histories["years"]).to_numpy()
    train, test = years <= year, years == year + 1
    # Revisions of a user-item pair are contiguous but unordered, and most pairs have only one.
    same_as_prev = np.pad(
        (user_idx[1:] == user_idx[:-1]) & (item_ids[1:] == item_ids[:-1]), 1
    )
    revised = np.flatnonzero(same_as_prev[:-1] | same_as_prev[1:])
    is_first = ~same_as_prev[revised]
    latest_year = np.maximum.reduceat(
        years[revised] * train[revised], np.flatnonzero(is_first)
    )[np.cumsum(is_first) - 1]
    train[revised] = years[revised] == latest_year
    test[revised] &= latest_year == 0
    return train, test


def _filter_histories(
    histories: pa.RecordBatch, mask: np.ndarray
) -> Iterator[pa.RecordBatch]:
    counts = np.bincount(pc.list_parent_indices(histories["years"]).to_numpy()[mask])
    user_idx = np.flatnonzero(counts)
    if len(user_idx):
        offsets = np.insert(np.cumsum(counts[user_idx]), 0, 0).astype(np.int32)
        columns = {
            name: histories[name].flatten().filter(mask)
            for name in ("item_ids", "ratings")
        }
        lists = {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in columns.items()
        }
        yield pa.record_batch({"user_id": histories["user_id"].take(user_idx), **lists})


def _sum_squared_errors(user_matrix, item_matrix, user_idx, item_idx, ratings) -> float:
    """Return the sum of squared errors, with each dot-product prediction rounded to one decimal (ties upwards)."""
    total = 0.0
    for start in range(0, len(ratings), STACK_ROWS):
        chunk = slice(start, start + STACK_ROWS)
        vectors = user_matrix.take(user_idx[chunk], axis=0), item_matrix.take(
            item_idx[chunk], axis=0
        )
        scores = np.einsum("ij,ij->i", *vectors, dtype=np.float64)
        total += np.square(np.floor(scores * 10 + 0.5) / 10 - ratings[chunk]).sum()
    return total

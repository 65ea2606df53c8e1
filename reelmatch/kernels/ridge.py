"""Batched accumulation and solving of the normal equations for many small ridge regressions."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmatch.kernels.arrays import (
    ItemVectors,
    lists_to_matrix,
    matrix_to_lists,
    pack_rows,
    unpack_rows,
)
from reelmatch.kernels.stacks import (
    STACK_GROUPS,
    Layout,
    Stack,
    lay_out,
    pack_layout,
    padded_groups,
    build_stacks,
)

Batches = Iterable[pa.RecordBatch]

# To update each item's equations less often, histories are buffered until they hold as many values as all item
# equations combined, clamped to these bounds. Task memory therefore scales with catalog size, not rating count.
MIN_CHUNK_CELLS = 1 << 21
CHUNK_CELLS = 1 << 24
CELLS_PER_RATING = 6
# Building a layout needs no vectors or equations in memory, so its chunks can be larger by this factor.
LAYOUT_FACTOR = 2


def equation_width(rank: int) -> int:
    """Return the number of values in one id's packed equations: the upper triangle of Y^T Y, plus Y^T r."""
    return rank * (rank + 3) // 2


def _coalesce_batches(
    batches: Batches, size_of: Callable[[pa.RecordBatch], int], target_size: int
) -> Batches:
    """Concatenate consecutive batches until their combined size reaches `target_size`."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += size_of(batch)
        if size >= target_size:
            yield pa.concat_batches(buffer)
            buffer, size = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _batch_transpose(matrices: np.ndarray) -> np.ndarray:
    return matrices.swapaxes(1, 2)


def _solve(gram: np.ndarray, rhs: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Solve (gram + penalty * I)x = rhs for a batch of symmetric, positive semi-definite matrices."""
    # For systems this small, vectorized Gaussian elimination is several times faster than one LAPACK call each.
    size = gram.shape[1]
    system = np.empty((size, size + 1, len(gram)), gram.dtype)
    for row in range(size):
        system[row, row:size] = gram[:, row, row:].T
    system[:, size] = rhs[:, :, 0].T
    pivots = np.einsum("iig->ig", system[:, :size])
    pivots += penalty
    for row in range(1, size):
        system[row, row:] -= np.einsum(
            "ig,ijg->jg", system[:row, row] / pivots[:row], system[:row, row:]
        )
    x = system[:, size]
    for row in reversed(range(size)):
        x[row] = (
            x[row] - np.einsum("ig,ig->g", system[row, row + 1 : size], x[row + 1 :])
        ) / pivots[row]
    return x.T.copy()[:, :, None]


class RidgeTasks:
    """Task functions for fitting one or more models in the same pass, each specified as (rank, reg_param).

    Each id's vectors and equations are concatenated across models.
    The output schema is (id, n_ratings, features) for vectors and (id, n_ratings, equations) for equations.
    """

    def __init__(self, models: Sequence[tuple[int, float]], dtype: str = "float64"):
        self._ranks = [int(rank) for rank, _ in models]
        self._reg_params = [float(reg_param) for _, reg_param in models]
        self._widths = [equation_width(rank) for rank in self._ranks]
        self._dtype = np.dtype(dtype)

    def solve_users(self, histories: Batches, items: ItemVectors) -> Batches:
        """Compute user vectors from (user_id, item_ids, ratings) rows. Every rated item must have a vector."""
        return self.solve_layouts(map(lay_out, self.chunks(histories, items)), items)

    def sum_item_equations(self, histories: Batches, items: ItemVectors) -> Batches:
        """Compute user vectors as in `solve_users`, but emit only the partial sums of each item's equations."""
        return self.sum_layouts(map(lay_out, self.chunks(histories, items)), items)

    def pack_layouts(self, histories: Batches, n_items: int) -> Batches:
        """Sort, stack and serialize histories once for reuse across training iterations."""
        return map(
            pack_layout, map(lay_out, self._chunks(histories, n_items, LAYOUT_FACTOR))
        )

    def solve_layouts(self, layouts: Iterable[Layout], items: ItemVectors) -> Batches:
        """Like `solve_users`, but for precomputed layouts."""
        for layout in layouts:
            _, counts, user_vectors = self._solve_layout(layout, items)
            yield self._vector_batch(layout.user_ids, counts, user_vectors)

    def sum_layouts(self, layouts: Iterable[Layout], items: ItemVectors) -> Batches:
        """Like `sum_item_equations`, but for precomputed layouts."""

        def iter_partials():
            for layout in layouts:
                item_idx, _, user_vectors = self._solve_layout(layout, items)
                for group_idx, counts, sums in self._equations(
                    layout.by_item, user_vectors
                ):
                    yield item_idx[group_idx], counts, sums

        return self._running_totals(pa.array(items[0]), iter_partials())

    def sum_equations(self, ratings: Batches, sign: int = 1) -> Batches:
        """Aggregate (id, rating, partner features) rows into partial equations. A `sign` of -1 retracts ratings."""
        for batch in ratings:
            encoded_ids = batch["id"].dictionary_encode()
            group_idx, counts, sums = map(
                np.concatenate, zip(*self._row_equations(batch, encoded_ids.indices))
            )
            yield self._equation_batch(
                encoded_ids.dictionary.take(group_idx), sign * counts, sign * sums
            )

    def total_equations(
        self, ratings: Batches, ids: pa.Array, sign: int = 1
    ) -> Batches:
        """Like `sum_equations`, but emit one partial sum per id. Ratings must belong to `ids` and may be unsorted."""
        chunks = _coalesce_batches(
            ratings,
            lambda rows: len(rows) * (sum(self._ranks) + CELLS_PER_RATING),
            MIN_CHUNK_CELLS,
        )
        partials = (
            partial
            for rows in chunks
            for partial in self._row_equations(rows, pc.index_in(rows["id"], ids))
        )
        return self._running_totals(ids, partials, sign)

    def add_equations(self, partials: Batches) -> Batches:
        """Merge partial equations, sorted by id, into one row per id that still has ratings."""
        for totals in self._totals(partials):
            yield self._equation_batch(*totals)

    def solve_equations(self, partials: Batches) -> Batches:
        """Merge partial equations, sorted by id, and solve for the vector of each id that still has ratings."""
        for ids, counts, sums in self._totals(partials):
            vectors = []
            for rank, reg_param, packed in zip(
                self._ranks, self._reg_params, np.hsplit(sums, np.cumsum(self._widths))
            ):
                packed_idx = np.zeros((rank + 1, rank + 1), np.intp)
                packed_idx[np.triu_indices(rank, m=rank + 1)] = np.arange(
                    packed.shape[1]
                )
                system = packed.take(
                    np.maximum(packed_idx, packed_idx.T)[:rank], axis=1
                )
                vectors.append(
                    _solve(system[:, :, :-1], system[:, :, -1:], reg_param * counts)[
                        :, :, 0
                    ]
                )
            yield self._vector_batch(ids, counts, np.hstack(vectors))

    def predict(self, users: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Return row-wise dot products of user and item vectors in double precision, one column per model."""
        return np.add.reduceat(
            users.astype(np.float64) * items, np.cumsum([0, *self._ranks[:-1]]), axis=1
        )

    def _running_totals(
        self, ids: pa.Array, partials: Iterable[tuple[np.ndarray, ...]], sign: int = 1
    ) -> Batches:
        total_counts = np.zeros(len(ids), np.int64)
        total_sums = np.zeros((len(ids), sum(self._widths)), self._dtype)
        for rated_idx, n_ratings, sums in partials:
            total_counts[rated_idx] += n_ratings
            total_sums[rated_idx] += sums
        for start in range(0, len(ids), STACK_GROUPS):
            rated_idx = start + np.flatnonzero(
                total_counts[start : start + STACK_GROUPS]
            )
            yield self._equation_batch(
                ids.take(rated_idx),
                sign * total_counts[rated_idx],
                sign * total_sums[rated_idx],
            )

    def _row_equations(
        self, rows: pa.RecordBatch, group_idx: pa.Array
    ) -> Iterator[tuple[np.ndarray, ...]]:
        features = lists_to_matrix(rows["features"], sum(self._ranks))
        return self._equations(
            build_stacks(
                group_idx.to_numpy(), np.arange(len(rows)), rows["rating"].to_numpy()
            ),
            features,
        )

    def chunks(self, histories: Batches, items: ItemVectors) -> Batches:
        """Coalesce histories into batches large enough to amortize a pass over all items."""
        return self._chunks(histories, len(items[0]))

    def _chunks(self, histories: Batches, n_items: int, factor: int = 1) -> Batches:
        def count_cells(batch):
            return (
                len(batch) * sum(self._ranks)
                + len(batch["ratings"].flatten()) * CELLS_PER_RATING
            )

        return _coalesce_batches(
            histories,
            count_cells,
            min(
                factor * max(n_items * sum(self._widths), MIN_CHUNK_CELLS), CHUNK_CELLS
            ),
        )

    def _designs(
        self, stacks: Iterable[Stack], features: np.ndarray
    ) -> Iterator[tuple[Stack, Iterator[np.ndarray]]]:
        """Build the augmented design matrices [Y r] of partner vectors and ratings for each stack and model."""
        # Padding entries index the extra zero row; the extra column is reserved for the rating.
        per_model = np.hsplit(
            features.astype(self._dtype, copy=False), np.cumsum(self._ranks[:-1])
        )
        lookup_tables = [np.pad(vectors, ((1, 0), (0, 1))) for vectors in per_model]

        def iter_designs(stack):
            for table in lookup_tables:
                design = table.take(stack.partners, axis=0)
                design[:, :, -1] = stack.ratings
                yield design

        return ((stack, iter_designs(stack)) for stack in stacks)

    def _solve_layout(
        self, layout: Layout, items: ItemVectors
    ) -> tuple[np.ndarray, ...]:
        """Return the indices of the layout's items in `items`, and its users' rating counts and solved vectors."""
        item_ids, item_matrix = items
        item_idx = np.searchsorted(item_ids, layout.item_ids)
        counts = np.empty(len(layout.user_ids), np.int64)
        user_vectors = np.empty((len(counts), sum(self._ranks)), self._dtype)
        for stack, designs in self._designs(
            layout.by_user, item_matrix.take(item_idx, axis=0)
        ):
            vectors = []
            for design, reg_param in zip(designs, self._reg_params):
                y = design[:, :, :-1]
                penalty = reg_param * stack.counts
                if y.shape[1] < y.shape[2]:
                    # With fewer ratings than factors, the equivalent dual system is smaller.
                    vectors.append(
                        _batch_transpose(y)
                        @ _solve(y @ _batch_transpose(y), design[:, :, -1:], penalty)
                    )
                else:
                    system = _batch_transpose(y) @ design
                    vectors.append(
                        _solve(system[:, :, :-1], system[:, :, -1:], penalty)
                    )
            counts[stack.owners], user_vectors[stack.owners] = (
                stack.counts,
                np.hstack(vectors)[:, :, 0],
            )
        return item_idx, counts, user_vectors

    def _equations(
        self, stacks: Iterable[Stack], features: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the group indices, rating counts and packed normal equations for each stack."""
        triu_indices = [
            np.flatnonzero(np.triu(np.ones((rank, rank + 1)))) for rank in self._ranks
        ]
        for stack, designs in self._designs(stacks, features):
            systems = (
                _batch_transpose(design[:, :, :-1]) @ design for design in designs
            )
            packed = [
                system.reshape(len(system), -1).take(idx, axis=1)
                for system, idx in zip(systems, triu_indices)
            ]
            yield stack.owners, stack.counts, np.hstack(packed)

    def _totals(self, partials: Batches) -> Iterator[tuple[np.ndarray, ...]]:
        """Sum partial equations per id, one stack of ids at a time. The input must be sorted by id."""
        for batch in self._whole_ids(partials):
            ids, n_partials = np.unique(batch["id"].to_numpy(), return_counts=True)
            counts = np.append(batch["n_ratings"].to_numpy(), 0)
            sums = self._sums(batch)
            for groups, rows in padded_groups(n_partials):
                has_ratings = counts[rows].sum(axis=1) > 0
                groups = groups[has_ratings]
                rows = rows[has_ratings]
                stack = sums.take(rows, axis=0)
                stack[rows < 0] = 0
                yield ids[groups], counts[rows].sum(axis=1), stack.sum(axis=1)

    def _whole_ids(self, partials: Batches) -> Batches:
        """Rebatch so that no id spans two batches. Rows for each batch's last id are summed and carried over."""
        carryover = []
        for batch in partials:
            batch = pa.concat_batches([*carryover, batch]) if carryover else batch
            ids = batch["id"].to_numpy()
            last_id_start = int(np.searchsorted(ids, ids[-1]))
            if last_id_start:
                yield batch[:last_id_start]
            count = batch["n_ratings"][last_id_start:].to_numpy().sum(keepdims=True)
            sums = self._sums(batch[last_id_start:]).sum(axis=0, keepdims=True)
            carryover = [self._equation_batch(ids[-1:], count, sums).cast(batch.schema)]
        yield from carryover

    def _sums(self, partials: pa.RecordBatch) -> np.ndarray:
        return unpack_rows(partials["equations"], self._dtype).reshape(
            len(partials), sum(self._widths)
        )

    @staticmethod
    def _vector_batch(ids, counts: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            [ids, counts, matrix_to_lists(vectors)],
            names=["id", "n_ratings", "features"],
        )

    @staticmethod
    def _equation_batch(
        ids: np.ndarray, counts: np.ndarray, sums: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            [ids, counts, pack_rows(sums)], names=["id", "n_ratings", "equations"]
        )

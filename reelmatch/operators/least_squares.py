"""Spark jobs for the user and item steps of an alternating least squares (ALS) sweep, i.e. one iteration.

Each id's vector v solves the normal equations (Y^T Y + reg_param * n * I) v = Y^T r, where r holds its n ratings
and Y the matching vectors of the opposite side. Both sides of the equation are sums over ratings, so tasks
pre-aggregate locally and only the partial sums are shuffled. This avoids skew, even if one movie has a third
of all ratings.
"""

import itertools
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from functools import partial
from typing import NamedTuple

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmatch.functions.vectors import dot
from reelmatch.kernels.folds import fold_errors, without_fold
from reelmatch.kernels.histories import pack_histories, unpack_histories
from reelmatch.kernels.pieces import split_batches, reassemble_batches
from reelmatch.kernels.ridge import Batches, RidgeTasks, equation_width
from reelmatch.kernels.stacks import unpack_layouts
from reelmatch.operators.vectors import (
    DEFAULT_RANK,
    broadcast_item_vectors,
    estimate_vector_bytes,
    with_vectors,
)
from reelmatch.scaling.bundles import bundled
from reelmatch.scaling.joins import join_lookup
from reelmatch.scaling.limits import (
    BROADCAST_BYTES,
    EQUATION_BYTES,
    MAX_ROWS_PER_TASK,
    estimate_task_count,
)
from reelmatch.scaling.scratch import cached, materialize, materialize_if_shuffled

EQUATIONS_SCHEMA = "id long, n_ratings long, equations binary"
PACKS_SCHEMA = "pieces array<binary>"
# Partial aggregate over held-out ratings: their count and the sum of squared errors for each setting.
ERRORS_SCHEMA = "n_scored long, squares array<double>"

# Histories are streamed, so a task can process this multiple of the usual row limit and emit fewer partial sums.
HISTORY_TASK_FACTOR = 4
# A task emits the equations of all items in every sweep, so size it at one input rating per this many output bytes.
SHARE_BYTES_PER_RATING = 2
MIN_FOLD_TASKS = 2

_PARTNER = {"user_id": "item_id", "item_id": "user_id"}
_DTYPES = {"double": "float64", "float": "float32"}


class AlsParams(NamedTuple):
    """ALS hyperparameters: the number of latent factors and the regularisation per rating."""

    rank: int
    reg_param: float


DEFAULT_SETTING = AlsParams(DEFAULT_RANK, 0.1)


class Solver:
    """Solves for factor vectors, as (id column, n_ratings, features), for one or more settings in a single pass.

    With multiple settings, their factors are concatenated in `features`. `precision` is 'double' or 'float'.
    """

    def __init__(
        self,
        settings: Sequence[AlsParams] = (DEFAULT_SETTING,),
        precision: str = "double",
    ):
        if any(rank < 1 or reg_param <= 0 for rank, reg_param in settings):
            raise ValueError(f"rank and reg_param must be positive: {settings}")
        self.settings = settings
        self.width = sum(rank for rank, _ in settings)
        self.tasks = RidgeTasks(settings, _DTYPES[precision])
        self.vectors_schema = f"id long, n_ratings long, features array<{precision}>"

    def equation_bytes(self, n_items: int) -> int:
        return estimate_vector_bytes(
            n_items, sum(equation_width(rank) for rank, _ in self.settings)
        )

    def items_fit_tasks(self, spark: SparkSession, n_items: int) -> bool:
        """Return whether the vectors and equations of all items fit in a single task's memory."""
        equation_bytes = self.equation_bytes(n_items)
        return estimate_vector_bytes(n_items, self.width) <= BROADCAST_BYTES.of(
            spark
        ) and equation_bytes <= EQUATION_BYTES.of(spark)

    def shares(
        self, ratings: DataFrame, fixed_vectors: DataFrame, key: str, sign: int = 1
    ) -> DataFrame:
        """Compute partial sums of the normal equations per `key`, over ratings with a match in `fixed_vectors`.

        Each partition has many ratings of the same items, so items are aggregated locally: in a streaming pass if
        they fit in task memory, otherwise after a sort. A user's ratings are spread across partitions, so they are
        range-partitioned first, which co-locates them while still splitting very long histories.
        """
        spark = ratings.sparkSession
        join_key = _PARTNER[key]
        tasks = self.tasks
        ratings = materialize_if_shuffled(ratings.select(key, join_key, "rating"))
        joined = join_lookup(
            ratings, fixed_vectors.select(join_key, "features"), join_key
        )
        if key == "user_id":
            joined = joined.repartitionByRange(key, join_key)
        keyed = joined.select(F.col(key).alias("id"), "rating", "features")
        if key == "item_id":
            n_items, n_ratings = ratings.agg(
                F.approx_count_distinct(key), F.count("*")
            ).first()
            if self.items_fit_tasks(spark, n_items):
                ids_bc = spark.sparkContext.broadcast(
                    ratings.select(key).distinct().toArrow()[key].combine_chunks()
                )
                keyed = keyed.coalesce(
                    estimate_task_count(spark, n_ratings / HISTORY_TASK_FACTOR)
                )
                return keyed.mapInArrow(
                    lambda batches: tasks.total_equations(batches, ids_bc.value, sign),
                    EQUATIONS_SCHEMA,
                )
        keyed = keyed.sortWithinPartitions("id")
        return keyed.mapInArrow(
            lambda batches: tasks.sum_equations(batches, sign), EQUATIONS_SCHEMA
        )

    def add(self, partial_sums: DataFrame) -> DataFrame:
        """Merge partial sums into one row per id. Ids with no remaining ratings are dropped."""
        return _partition_and_sort_by_id(partial_sums).mapInArrow(
            self.tasks.add_equations, EQUATIONS_SCHEMA
        )

    def solve(
        self, partial_sums: DataFrame, key: str, n_tasks: int | None = None
    ) -> DataFrame:
        """Merge partial sums and solve the normal equations for each id."""
        vectors = _partition_and_sort_by_id(partial_sums, n_tasks).mapInArrow(
            self.tasks.solve_equations, self.vectors_schema
        )
        return vectors.withColumnRenamed("id", key)

    def solve_users(self, ratings: DataFrame, items: DataFrame) -> DataFrame:
        """Solve for user vectors with the item vectors fixed. Ratings of items without a vector are ignored."""
        if not self.items_fit_tasks(ratings.sparkSession, items.count()):
            return JoinSweeps(self, ratings).users(items)
        matched_ratings = materialize_if_shuffled(
            join_lookup(ratings, items.select("item_id"), "item_id", "semi")
        )
        return BroadcastSweeps(
            self, build_history_packs(matched_ratings, matched_ratings.count())
        ).users(items)

    @contextmanager
    def sweeps(
        self, ratings: DataFrame, item_counts: DataFrame, cluster_fraction: float = 1.0
    ) -> Iterator["Sweeps"]:
        """Prepare `ratings` for repeated sweeps, given each item's `n_ratings` in `item_counts`.

        Write or materialize the results before the context exits.
        """
        spark = ratings.sparkSession
        n_items, n_ratings = item_counts.agg(
            F.count("*"), F.zeroifnull(F.sum("n_ratings"))
        ).first()
        if not self.items_fit_tasks(spark, n_items):
            yield JoinSweeps(self, ratings)
            return
        n_tasks = estimate_task_count(
            spark, n_ratings / HISTORY_TASK_FACTOR, cluster_fraction
        )
        with self.history_sweeps(
            build_history_packs(ratings, n_ratings).repartition(n_tasks), n_items
        ) as sweeps:
            yield sweeps

    @contextmanager
    def history_sweeps(
        self,
        histories: DataFrame,
        n_items: int,
        filter_ratings: Callable[[Batches], Batches] = iter,
    ) -> Iterator["LayoutSweeps"]:
        """Like `sweeps`, for the output of `build_history_packs` filtered by `filter_ratings`.

        The items must fit in task memory.
        """
        tasks = self.tasks

        def build_layouts(packs):
            return split_batches(
                tasks.pack_layouts(filter_ratings(unpack_histories(packs)), n_items)
            )

        with cached(map_packs(histories, build_layouts, PACKS_SCHEMA)) as layouts:
            with closing(LayoutSweeps(self, layouts)) as sweeps:
                yield sweeps


class JoinSweeps:
    """Join-based sweeps for a catalog of any size: each step joins the ratings to the opposite side's vectors."""

    def __init__(self, solver: Solver, ratings: DataFrame):
        self._solver = solver
        self._ratings = ratings

    def users(self, items: DataFrame) -> DataFrame:
        return self._solve("user_id", items)

    def next_items(self, items: DataFrame) -> DataFrame:
        return materialize(self._solve("item_id", materialize(self.users(items))))

    def _solve(self, key: str, fixed_vectors: DataFrame) -> DataFrame:
        return self._solver.solve(
            self._solver.shares(self._ratings, fixed_vectors, key), key
        )


class BroadcastSweeps:
    """Broadcast-based sweeps for a catalog that fits in task memory, which also bounds each user's history length.

    Histories keep their partitioning. Each task solves for its users from the broadcast item vectors and adds
    them to the item equations in the same pass, so neither ratings nor user vectors are shuffled during training.
    The item equations are solved by `n_tasks` tasks.
    """

    _unpack = staticmethod(unpack_histories)

    def __init__(
        self, solver: Solver, histories: DataFrame, n_tasks: int | None = None
    ):
        self._solver = solver
        self._histories = histories
        self._n_tasks = n_tasks
        self._solve_users = solver.tasks.solve_users
        self._sum_equations = solver.tasks.sum_item_equations
        self._shared: list[Broadcast] = []

    def users(self, items: DataFrame) -> DataFrame:
        vectors = self._training_pass(
            self._solve_users, items, self._solver.vectors_schema
        )
        return vectors.withColumnRenamed("id", "user_id")

    def next_items(self, items: DataFrame) -> DataFrame:
        partial_sums = self._training_pass(self._sum_equations, items, EQUATIONS_SCHEMA)
        return self._solver.solve(partial_sums, "item_id", self._n_tasks)

    def close(self) -> None:
        for vectors_bc in self._shared:
            vectors_bc.destroy()

    def _training_pass(self, kernel, items: DataFrame, schema: str) -> DataFrame:
        return self._pass(kernel, items, schema)

    def _pass(self, kernel, items: DataFrame, schema: str) -> DataFrame:
        vectors_bc = broadcast_item_vectors(items, self._solver.width)
        unpack = self._unpack
        self._shared.append(vectors_bc)
        return map_packs(
            self._histories,
            lambda packs: kernel(unpack(packs), vectors_bc.value),
            schema,
        )


class LayoutSweeps(BroadcastSweeps):
    """`BroadcastSweeps` over pre-sorted, pre-stacked histories, so that each sweep only does the arithmetic."""

    _unpack = staticmethod(unpack_layouts)

    def __init__(self, solver: Solver, layouts: DataFrame):
        super().__init__(solver, layouts)
        self._solve_users = solver.tasks.solve_layouts
        self._sum_equations = solver.tasks.sum_layouts


Sweeps = JoinSweeps | BroadcastSweeps


class JoinFoldSweeps(JoinSweeps):
    """`JoinSweeps` that hold out the ratings of one `fold`."""

    def __init__(self, solver: Solver, ratings: DataFrame, held_out_fold: int):
        super().__init__(solver, ratings.filter(F.col("fold") != held_out_fold))
        self._held_out = ratings.filter(F.col("fold") == held_out_fold)

    def errors(self, items: DataFrame) -> DataFrame:
        """Return `ERRORS_SCHEMA` rows for the held-out ratings whose user and item both have a vector."""
        ranks = [setting.rank for setting in self._solver.settings]
        spans = zip(ranks, itertools.accumulate(ranks, initial=0))
        squared_errors = [
            F.pow(dot("user_features", "item_features", *span) - F.col("rating"), 2)
            for span in spans
        ]
        joined = with_vectors(self._held_out, materialize(self.users(items)), items)
        return joined.select(
            F.lit(1).cast("long").alias("n_scored"),
            F.array(*squared_errors).alias("squares"),
        )


class BroadcastFoldSweeps(BroadcastSweeps):
    """`BroadcastSweeps` that hold out one fold. The histories must include their ratings' `folds`."""

    def __init__(
        self, solver: Solver, histories: DataFrame, n_tasks: int, held_out_fold: int
    ):
        super().__init__(solver, histories, n_tasks)
        self._left_out = held_out_fold

    def errors(self, items: DataFrame) -> DataFrame:
        """Like `JoinFoldSweeps.errors`, but each task scores its own users, so user vectors are never materialized."""
        return self._pass(
            partial(fold_errors, fold=self._left_out, tasks=self._solver.tasks),
            items,
            ERRORS_SCHEMA,
        )

    def _training_pass(self, kernel, items: DataFrame, schema: str) -> DataFrame:
        held_out_fold = self._left_out
        return self._pass(
            lambda batches, vectors: kernel(
                without_fold(batches, held_out_fold), vectors
            ),
            items,
            schema,
        )


class FoldedRatings:
    """Ratings with a `fold` column, prepared for concurrent cross-validation fits that each hold out one fold.

    The ratings are counted, shuffled and cached once, regardless of the number of folds. Call `close` after use.
    Tasks are sized for `widest_solver`, which has all settings that may run in the same pass.
    """

    def __init__(self, ratings: DataFrame, n_folds: int, widest_solver: Solver):
        self._ratings = ratings
        train_counts = F.array(
            *[F.count_if(F.col("fold") != fold) for fold in range(n_folds)]
        ).alias("outside")
        self._counts = materialize(
            ratings.groupBy("item_id").agg(
                F.count("*").alias("n_ratings"), train_counts
            )
        )
        self.n_items, n_ratings = self._counts.agg(
            F.count("*"), F.zeroifnull(F.sum("n_ratings"))
        ).first()
        spark = ratings.sparkSession
        equation_bytes = min(
            widest_solver.equation_bytes(self.n_items), EQUATION_BYTES.of(spark)
        )
        task_factor = max(
            HISTORY_TASK_FACTOR,
            equation_bytes / SHARE_BYTES_PER_RATING / MAX_ROWS_PER_TASK.of(spark),
        )
        self._n_tasks = max(
            MIN_FOLD_TASKS,
            estimate_task_count(spark, n_ratings / task_factor, 1 / n_folds),
        )
        self._histories = (
            build_history_packs(ratings, n_ratings, "fold")
            .repartition(self._n_tasks)
            .persist()
        )

    def item_counts(self, held_out_fold: int) -> DataFrame:
        """Return (item_id, n_ratings) for the items rated in the training folds."""
        counts = self._counts.select(
            "item_id", F.col("outside")[held_out_fold].alias("n_ratings")
        )
        return counts.filter(F.col("n_ratings") > 0)

    @contextmanager
    def sweeps(
        self, solver: Solver, held_out_fold: int
    ) -> Iterator[JoinFoldSweeps | BroadcastFoldSweeps]:
        """Like `Solver.sweeps`, but the sweeps exclude `held_out_fold` from training and can evaluate on it."""
        if not solver.items_fit_tasks(self._ratings.sparkSession, self.n_items):
            yield JoinFoldSweeps(solver, self._ratings, held_out_fold)
            return
        with closing(
            BroadcastFoldSweeps(solver, self._histories, self._n_tasks, held_out_fold)
        ) as sweeps:
            yield sweeps

    def close(self) -> None:
        self._histories.unpersist()


def _partition_and_sort_by_id(df: DataFrame, n_tasks: int | None = None) -> DataFrame:
    return (
        df.repartition(n_tasks, "id") if n_tasks else df.repartition("id")
    ).sortWithinPartitions("id")


def build_history_packs(
    ratings: DataFrame, n_ratings: int, *extra_cols: str
) -> DataFrame:
    """Pack ratings and any `extra_cols` into a few rows of complete user histories for `map_packs`.

    `n_ratings` is the approximate input row count.
    """
    bundles = bundled(
        ratings.select("user_id", "item_id", "rating", *extra_cols),
        "user_id",
        n_ratings,
    )
    return bundles.mapInArrow(
        lambda batches: split_batches(pack_histories(batches)), PACKS_SCHEMA
    )


def map_packs(
    packs: DataFrame, kernel: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Reassemble `split_batches` output and stream it to `kernel` one batch at a time, regardless of partition size."""
    return packs.select(F.explode("pieces").alias("piece")).mapInArrow(
        lambda chunks: kernel(reassemble_batches(chunks)), schema
    )

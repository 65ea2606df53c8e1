"""Explicit-feedback matrix factorisation by alternating least squares (Zhou et al., 2008).

The objective matches MLlib's ALS: squared error plus `reg_param` times each vector's rating count times its
squared norm, without bias terms. Training is implemented here because MLlib's estimator supports only 32-bit
ids, collects all ratings of an item in one task, and can neither warm-start nor resume from a checkpoint.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmatch.functions.hashing import uniform_hash
from reelmatch.operators import vectors
from reelmatch.operators.least_squares import DEFAULT_SETTING, AlsParams, Solver, Sweeps
from reelmatch.operators.profiling import fingerprint
from reelmatch.operators.ratings import count_ratings_by_item
from reelmatch.scaling.joins import join_lookup
from reelmatch.scaling.scratch import materialize
from reelmatch.sources.stored import StoredTable

DEFAULT_SWEEPS = 10

# Initialize each item's first factor to a constant, so it captures the global rating level immediately, and the
# others to small seeded noise. This gives a lower held-out error than fully random initialization.
INIT_LEVEL = 1.9
INIT_NOISE = 0.2


@dataclass(frozen=True)
class FactorModel:
    """User and item vectors, each as (id column, n_ratings, features), with their training parameters."""

    users: DataFrame
    items: DataFrame
    setting: AlsParams
    sweeps: int
    seed: int | None = None

    def predict(self, df: DataFrame, digits: int | None = 1) -> DataFrame:
        """Add a `prediction` column, dropping rows whose user or item the model has not seen."""
        return vectors.predict(df, self.users, self.items, self.setting.rank, digits)

    def recommend(self, k: int = 10, exclude: DataFrame | None = None) -> DataFrame:
        """Return the top `k` items per user. Already rated items are included unless passed in `exclude`."""
        return vectors.recommend_top_items(
            self.users, self.items, self.setting.rank, k, exclude
        )

    def factors(self) -> DataFrame:
        """Return the user and item vectors in one DataFrame, as (side, id, n_ratings, features)."""
        return union_sides(self.users, self.items)

    def save(self, table: StoredTable, trained_on: str | None = None) -> "FactorModel":
        """Save the vectors and parameters in a single commit, and return the reloaded model."""
        table.replace(
            self.factors(),
            _fit_metadata(self.setting, self.sweeps, self.seed, trained_on),
            partition_by=("side",),
        )
        return FactorModel.load(table)

    @staticmethod
    def load(table: StoredTable) -> "FactorModel":
        factors, metadata = table.read(), table.note()
        users, items = (
            factors.filter(F.col("side") == side).select(
                F.col("id").alias(f"{side}_id"), "n_ratings", "features"
            )
            for side in ("user", "item")
        )
        return FactorModel(
            users,
            items,
            AlsParams(metadata["rank"], metadata["reg_param"]),
            metadata["sweeps"],
            metadata["seed"],
        )


def _fit_metadata(
    params: AlsParams, sweeps: int, seed: int | None, trained_on: str | None
) -> dict:
    return {
        **params._asdict(),
        "sweeps": sweeps,
        "seed": seed,
        "trained_on": trained_on,
    }


def union_sides(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union per-user and per-item DataFrames with matching value columns, keyed by `side` and `id`."""
    users, items = (
        df.select(F.lit(side).alias("side"), "*").withColumnRenamed(f"{side}_id", "id")
        for side, df in (("user", users), ("item", items))
    )
    return users.unionByName(items)


def fit_vectors(
    ratings: DataFrame,
    solver: Solver,
    sweeps: int = DEFAULT_SWEEPS,
    seed: int = 0,
    cluster_share: float = 1.0,
) -> tuple[DataFrame, DataFrame]:
    """Fit all of the solver's parameter sets in shared passes over `ratings`, which must be unique per (user, item).

    Returns the user and item vectors. Users are solved last.
    """
    item_counts = materialize(count_ratings_by_item(ratings))
    with solver.sweeps(ratings, item_counts, cluster_share) as sweep:
        items = materialize_as_float32(
            run_sweeps(sweep, initialize_vectors(item_counts, solver, seed), sweeps)
        )
        return materialize_as_float32(sweep.users(items)), items


def materialize_as_float32(factors: DataFrame) -> DataFrame:
    """Cast solved vectors to float32, the precision of a trained model, and materialize them."""
    return materialize(
        factors.withColumn("features", F.col("features").cast("array<float>"))
    )


def initialize_vectors(items: DataFrame, solver: Solver, seed: int) -> DataFrame:
    """Add the initial `features` for training from scratch."""
    factor_indices = F.lit(
        [index for params in solver.settings for index in range(params.rank)]
    )

    def initial_value(index):
        noise = (2 * uniform_hash(F.xxhash64("item_id", index), seed) - 1) * INIT_NOISE
        return F.when(index == 0, INIT_LEVEL).otherwise(noise)

    return items.withColumn("features", F.transform(factor_indices, initial_value))


def run_sweeps(
    sweep: Sweeps,
    items: DataFrame,
    sweeps: int,
    checkpoint: StoredTable | None = None,
    run_config: dict | None = None,
) -> DataFrame:
    """Run `sweeps` ALS iterations starting from `items`, and return the item vectors.

    If `checkpoint` is given, the item vectors are committed to it after each sweep. A later call with the same
    `run_config`, which identifies the fit, resumes from the checkpoint.
    """
    n_completed = 0
    if checkpoint and checkpoint.exists() and checkpoint.note()["run"] == run_config:
        items = checkpoint.read()
        n_completed = checkpoint.note()["finished"]
    for iteration in range(n_completed + 1, sweeps + 1):
        items = sweep.next_items(items)
        if checkpoint:
            items = checkpoint.replace(
                items, {"run": run_config, "finished": iteration}
            )
            checkpoint.discard_superseded()
    return items


def fit_als(
    ratings: DataFrame,
    params: AlsParams = DEFAULT_SETTING,
    sweeps: int = DEFAULT_SWEEPS,
    seed: int = 0,
) -> FactorModel:
    """Fit one model. Initialization depends only on ids and seed, so partitioning does not affect the result."""
    return FactorModel(
        *fit_vectors(ratings, Solver([params]), sweeps, seed), params, sweeps, seed
    )


def fit_or_load(
    ratings: DataFrame,
    table: StoredTable,
    params: AlsParams = DEFAULT_SETTING,
    sweeps: int = DEFAULT_SWEEPS,
    seed: int = 0,
) -> FactorModel:
    """Load the model in `table` if its parameters and ratings fingerprint match; otherwise fit and save a new one."""
    trained_on = fingerprint(ratings.select("user_id", "item_id", "rating"))
    if table.note() == _fit_metadata(params, sweeps, seed, trained_on):
        return FactorModel.load(table)
    return fit_als(ratings, params, sweeps, seed).save(table, trained_on)


def warm_start(
    ratings: DataFrame,
    saved_items: DataFrame,
    checkpoint: StoredTable,
    params: AlsParams = DEFAULT_SETTING,
    sweeps: int = DEFAULT_SWEEPS,
) -> FactorModel:
    """Train in double precision from the given item vectors; rated items without one are initialized to zero.

    Each sweep solves the users and then the items. The item vectors fully determine later sweeps, so they are
    committed to `checkpoint`, and a later call with the same input resumes from them.
    """
    saved_items = saved_items.select("item_id", F.col("features").cast("array<double>"))
    run_config = {
        **params._asdict(),
        "sweeps": sweeps,
        "ratings": fingerprint(ratings),
        "start": fingerprint(saved_items),
    }
    if (checkpoint.note() or {}).get("run") != run_config:
        initial_items = count_ratings_by_item(ratings).join(
            saved_items, "item_id", "left"
        )
        zeros = F.array_repeat(F.lit(0.0), params.rank)
        checkpoint.replace(
            initial_items.withColumn("features", F.coalesce("features", zeros)),
            {"run": run_config, "finished": 0},
        )

    items = checkpoint.read()
    with Solver([params]).sweeps(ratings, items) as sweep:
        for iteration in range(checkpoint.note()["finished"] + 1, sweeps):
            items = checkpoint.replace(
                sweep.next_items(items), {"run": run_config, "finished": iteration}
            )
            checkpoint.discard_superseded()
        return FactorModel(
            materialize(sweep.users(items)),
            materialize(sweep.next_items(items)),
            params,
            sweeps,
        )


def fold_in(
    ratings: DataFrame,
    users: DataFrame,
    items: DataFrame,
    params: AlsParams = DEFAULT_SETTING,
) -> DataFrame:
    """Compute vectors for users missing from `users`, using their ratings and holding the item vectors fixed."""
    return Solver([params]).solve_users(
        join_lookup(ratings, users.select("user_id"), "user_id", "anti"), items
    )

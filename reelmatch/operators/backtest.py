"""Backtest the factor model by retraining it on point-in-time snapshots of the ratings."""

import calendar
import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmatch.kernels.histories import unpack_histories
from reelmatch.kernels.replay import as_of, year_errors
from reelmatch.operators.als import (
    DEFAULT_SWEEPS,
    run_sweeps,
    fit_vectors,
    materialize_as_float32,
    initialize_vectors,
)
from reelmatch.operators.least_squares import (
    HISTORY_TASK_FACTOR,
    Solver,
    map_packs,
    build_history_packs,
)
from reelmatch.operators.metrics import rmse
from reelmatch.operators.ratings import RATING_KEY, filter_valid_ratings
from reelmatch.operators.vectors import predict, broadcast_item_vectors
from reelmatch.scaling.concurrency import side_by_side
from reelmatch.scaling.limits import estimate_task_count
from reelmatch.scaling.scratch import cached, materialize, scratch_scope
from reelmatch.sources.literals import literal_frame

YEARS = range(2020, 2025)
REPORT_SCHEMA = "year int, n_train long, n_test long, n_scored long, rmse double, baseline_rmse double, train_rmse double"
SHARES_SCHEMA = (
    "n_train long, n_test long, n_scored long, train_total double, train_squares double, squares double, "
    "mean double, spread double"
)

# Each running fit holds its ratings on the executors, so limit concurrency to what queues this many tasks per core.
QUEUED_TASKS = 3


def yearly_backtest(raw_ratings: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Return one row of metrics per UTC year, training on earlier ratings and testing on pairs first rated that year.

    A single shuffle finds the latest rating per user and item as of each year boundary. A null `ts` sorts first.
    If the catalog fits in a task, a second shuffle groups the ratings by user, and all years are fitted and scored
    on that copy. Otherwise each year joins its own ratings to the vectors.
    """
    spark, solver = raw_ratings.sparkSession, Solver()
    revisions = materialize(
        _revisions(raw_ratings, sorted({*years, *(year + 1 for year in years)}))
    )
    items = materialize(
        revisions.groupBy("item_id").agg(
            F.min("year").alias("year"), F.count("*").alias("n_ratings")
        )
    )
    n_items, n_ratings = items.agg(
        F.count("*"), F.zeroifnull(F.sum("n_ratings"))
    ).first()
    if solver.items_fit_tasks(spark, n_items):
        n_tasks = estimate_task_count(
            spark, n_ratings / HISTORY_TASK_FACTOR, 1 / len(years)
        )
        max_concurrency = 1 + math.ceil(
            QUEUED_TASKS * spark.sparkContext.defaultParallelism / n_tasks
        )
        with cached(
            build_history_packs(revisions, n_ratings, "year").repartition(n_tasks)
        ) as histories:
            backtests = [
                partial(_backtest_by_broadcast, histories, items, n_items, solver, year)
                for year in years
            ]
            reports = side_by_side(spark, *backtests, at_once=max_concurrency)
    else:
        reports = side_by_side(
            spark,
            *[partial(_backtest_by_joins, revisions, solver, year) for year in years],
        )
    return literal_frame(spark, reports, REPORT_SCHEMA)


def _revisions(raw_ratings: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return the latest rating per user and item in each interval between cutoffs, ending at the start of `year`."""
    cutoffs = {year: calendar.timegm((year, 1, 1, 0, 0, 0)) for year in years}
    cutoff_year = F.coalesce(
        *[
            F.when(F.col("ts").isNull() | (F.col("ts") < cutoff), year)
            for year, cutoff in cutoffs.items()
        ]
    )
    with_year = (
        filter_valid_ratings(raw_ratings)
        .withColumn("year", cutoff_year)
        .filter(F.col("year").isNotNull())
    )
    latest_rating = F.max(F.struct("ts", "rating"))["rating"]
    return with_year.groupBy(*RATING_KEY, "year").agg(
        latest_rating.cast("double").alias("rating")
    )


def _backtest_by_broadcast(
    histories: DataFrame, items: DataFrame, n_items: int, solver: Solver, year: int
) -> tuple:
    """Backtest one year. Each task scores its own users, so user vectors are never stored or joined."""
    with scratch_scope(histories.sparkSession):
        initial_items = initialize_vectors(
            items.filter(F.col("year") <= year), solver, seed=0
        )
        with solver.history_sweeps(
            histories, n_items, partial(as_of, year=year)
        ) as sweep:
            vectors = broadcast_item_vectors(
                materialize_as_float32(
                    run_sweeps(sweep, initial_items, DEFAULT_SWEEPS)
                ),
                solver.width,
            )
        score = partial(year_errors, year=year, tasks=solver.tasks)
        partial_stats = map_packs(
            histories,
            lambda packs: score(unpack_histories(packs), vectors.value),
            SHARES_SCHEMA,
        )
        try:
            return year, *_aggregate_metrics(materialize(partial_stats))
        finally:
            vectors.destroy()


def _aggregate_metrics(partial_stats: DataFrame) -> tuple:
    def average(sum_col: Column | str, count_col: str) -> Column:
        return F.try_divide(F.sum(sum_col), F.sum(count_col))

    (train_mean,) = partial_stats.agg(average("train_total", "n_train")).first()
    baseline_sse = F.col("spread") + F.col("n_scored") * F.pow(
        F.col("mean") - F.lit(train_mean).cast("double"), 2
    )
    counts = [F.zeroifnull(F.sum(name)) for name in ("n_train", "n_test", "n_scored")]
    mse_exprs = (
        average("squares", "n_scored"),
        average(baseline_sse, "n_scored"),
        average("train_squares", "n_train"),
    )
    return partial_stats.agg(*counts, *map(F.sqrt, mse_exprs)).first()


def _backtest_by_joins(revisions: DataFrame, solver: Solver, year: int) -> tuple:
    """Backtest one year using joins, which works for a catalog of any size."""
    before, after = (
        F.max_by("rating", F.when(F.col("year") <= cutoff, F.col("year")))
        for cutoff in (year, year + 1)
    )
    with scratch_scope(revisions.sparkSession):
        snapshots = materialize(
            revisions.groupBy(*RATING_KEY).agg(
                before.alias("before"), after.alias("after")
            )
        )
        train, test = (
            snapshots.select(*RATING_KEY, rating.alias("rating")).filter(
                F.col("rating").isNotNull()
            )
            for rating in (
                F.col("before"),
                F.when(F.col("before").isNull(), F.col("after")),
            )
        )
        n_train, train_mean = train.agg(F.count("*"), F.avg("rating")).first()
        vectors = fit_vectors(train, solver)
        test_metrics = (
            predict(test, *vectors)
            .agg(F.count("*"), rmse(), rmse(F.lit(train_mean).cast("double")))
            .first()
        )
        return (
            year,
            n_train,
            test.count(),
            *test_metrics,
            *predict(train, *vectors).agg(rmse()).first(),
        )

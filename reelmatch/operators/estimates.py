"""Approximations for queries that are too expensive to compute exactly. None uses unseeded randomness."""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmatch.functions.hashing import uniform_hash
from reelmatch.operators.pairs import PAIR_KEY, choose_tiling
from reelmatch.operators.ratings import RATING_KEY
from reelmatch.operators.similarity import (
    MIN_COSINE,
    MIN_RATERS,
    compute_cosine_scores,
    get_frequent_items,
    filter_strong_pairs,
)
from reelmatch.operators.vectors import DEFAULT_RANK, recommend_top_items
from reelmatch.scaling.joins import choose_join_strategy, join_lookup
from reelmatch.scaling.scratch import cached, materialize

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)

# Counters in the frequent-items sketch for each item that could reach the frequency threshold.
COUNTERS_PER_HEAVY_ITEM = 50


def approx_distinct_raters(ratings: DataFrame, sketch_bits: int = 13) -> DataFrame:
    """Estimate the distinct raters per item, plus an overall row with a null `item_id`.

    A theta sketch keeps the lowest 2**sketch_bits user hashes. It is exact below that many users, has about 1%
    error above, and is unaffected by duplicates. The overall count comes from the union of the per-item sketches.
    """
    sketch = F.theta_sketch_agg("user_id", sketch_bits).alias("sketch")
    per_item = materialize(ratings.groupBy("item_id").agg(sketch))
    overall = per_item.agg(F.theta_union_agg("sketch", sketch_bits).alias("sketch"))
    sketches = per_item.unionByName(overall, allowMissingColumns=True)
    return sketches.select(
        "item_id", F.theta_sketch_estimate("sketch").alias("n_users")
    )


def find_heavy_hitters(ratings: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the items that account for at least `min_share` of all rows, as (item_id, n_rows, n_total).

    One scan builds a frequent-items sketch, so memory and shuffle size do not grow with item cardinality.
    There are no false negatives, and counts are overestimated by less than `min_share * n_total / 10`.
    """
    k = math.ceil(2 / min_share)
    top_k = F.call_function(
        "approx_top_k",
        F.col("item_id"),
        F.lit(k),
        F.lit(COUNTERS_PER_HEAVY_ITEM * k // 2),
    )
    counts = ratings.agg(top_k.alias("top"), F.count("*").alias("n_total")).select(
        F.inline("top"), "n_total"
    )
    return counts.toDF("item_id", "n_rows", "n_total").filter(
        F.col("n_rows") / F.col("n_total") >= min_share
    )


def approx_count_quantiles(
    ratings: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate quantiles of items per user and users per item, with a relative rank error of at most 1/`accuracy`."""
    side_keys = [
        F.struct(F.lit(side).alias("side"), F.col(f"{side}_id").alias("id"))
        for side in ("user", "item")
    ]
    counts = (
        ratings.select(*RATING_KEY)
        .distinct()
        .select(F.inline(F.array(*side_keys)))
        .groupBy("side", "id")
        .count()
    )
    rows = []
    for side in ("user", "item"):
        side_count = F.when(F.col("side") == side, F.col("count"))
        values = F.percentile_approx(side_count, list(quantiles), accuracy)
        rows += [
            F.struct(
                F.lit(side).alias("side"),
                F.lit(quantile).alias("quantile"),
                F.count(side_count).alias("n_keys"),
                values[index].alias("n_ratings"),
            )
            for index, quantile in enumerate(quantiles)
        ]
    return counts.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def likely_strong_pairs(
    ratings: DataFrame,
    min_score: float = MIN_COSINE,
    min_pairs: int = MIN_RATERS,
    max_miss_rate: float = 0.01,
    n_pilots: int = 100,
) -> DataFrame:
    """Find nearly all strong pairs, with exact scores, by pruning pairs of rarely rated items.

    Most co-rated pairs consist of two rare items, and very few of those are strong. A hash-based pilot sample of about
    `n_pilots` items is paired with all other items to estimate the distribution of the rating count product in strong
    pairs. The full pass then skips pairs whose product is below the `max_miss_rate` quantile of that distribution.
    Both passes share one shuffle of the ratings.
    """
    frequent_items = materialize(get_frequent_items(ratings, min_pairs))
    join = choose_join_strategy(frequent_items)
    with_counts = join(ratings, frequent_items, "item_id")
    is_pilot = uniform_hash("item_id") * frequent_items.count() < n_pilots
    tiling = choose_tiling(with_counts)

    with cached(
        tiling.tiles(
            with_counts, is_pilot.alias("chosen"), F.col("n_ratings").alias("weight")
        )
    ) as tiles:
        pilot_pairs = filter_strong_pairs(
            compute_cosine_scores(tiling.sum_tiles(tiles, only_chosen=True)),
            min_score,
            min_pairs,
        )
        for item_col in PAIR_KEY:
            pilot_pairs = join(
                pilot_pairs, frequent_items.toDF(item_col, f"{item_col}_n"), item_col
            )
        min_product = _quantile_lower_bound(
            pilot_pairs,
            F.col("item_a_n").cast("double") * F.col("item_b_n"),
            max_miss_rate,
        )
        strong_pairs = filter_strong_pairs(
            compute_cosine_scores(tiling.sum_tiles(tiles, min_product=min_product)),
            min_score,
            min_pairs,
        )
        return materialize(
            strong_pairs.withColumns(
                {"item_a": F.least(*PAIR_KEY), "item_b": F.greatest(*PAIR_KEY)}
            )
        )


def _quantile_lower_bound(df: DataFrame, value: Column, quantile: float) -> float:
    """Return a lower bound on the given quantile of `value`, which must be positive, or 0 if `df` is empty."""
    # Log-scale buckets, four per power of two, give a deterministic histogram of at most a few hundred rows.
    histogram = sorted(df.groupBy(F.floor(4 * F.log2(value))).count().collect())
    target_rank = quantile * sum(count for _, count in histogram)
    cumulative = zip(histogram, itertools.accumulate(count for _, count in histogram))
    return next(
        (2 ** (bucket / 4) for (bucket, _), count in cumulative if count > target_rank),
        0.0,
    )


def shortlisted_top_items(
    users: DataFrame,
    items: DataFrame,
    rank: int = DEFAULT_RANK,
    k: int = 10,
    max_miss_rate: float = 0.04,
    first_pilots: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Approximate `recommend_top_items`, using the top items of a pilot sample of users as the candidate set.

    Few items appear in any user's top `k`, so the candidates are a small part of the catalog, and the cost of finding
    them does not grow with the number of users. The fraction of pilot recommendations whose item appears only once
    estimates the miss rate for other users (Good-Turing). The sample doubles until that estimate is at most
    `max_miss_rate`, or until all users are sampled.
    """
    for n_pilots in (first_pilots << doublings for doublings in itertools.count()):
        pilot_users = materialize(
            users.orderBy(uniform_hash("user_id", seed), "user_id").limit(n_pilots)
        )
        candidates = materialize(
            recommend_top_items(pilot_users, items, rank, k).groupBy("item_id").count()
        )
        n_singletons, n_recs = candidates.agg(
            F.count_if(F.col("count") == 1), F.zeroifnull(F.sum("count"))
        ).first()
        if n_singletons <= max_miss_rate * n_recs or pilot_users.count() < n_pilots:
            return recommend_top_items(
                users,
                materialize(join_lookup(items, candidates, "item_id", "semi")),
                rank,
                k,
            )

"""Item-item cosine similarity, computed over the users who rated both items."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmatch.functions.scores import safe_ratio
from reelmatch.operators.pairs import PAIR_KEY, pair_moments
from reelmatch.operators.ratings import count_ratings_by_item
from reelmatch.operators.splits import MODEL_SEED, TEST_FRACTION, is_held_out
from reelmatch.scaling.joins import join_lookup
from reelmatch.scaling.ordering import top_k
from reelmatch.scaling.scratch import materialize

# A pair is strong if both its cosine similarity and its number of common raters strictly exceed these thresholds.
MIN_COSINE = 0.97
MIN_RATERS = 50


def compute_cosine_scores(moments: DataFrame) -> DataFrame:
    """Compute (item_a, item_b, cosine_score, num_pairs) from pair moments.

    Ratings are not mean-centred and the norms cover common raters only, so a pair with one common rater scores 1.
    """
    cosine = safe_ratio("sum_ab", F.sqrt("sum_aa") * F.sqrt("sum_bb"))
    return moments.select(*PAIR_KEY, cosine.alias("cosine_score"), "num_pairs")


def item_similarity(ratings: DataFrame) -> DataFrame:
    """Compute the cosine similarity and common rater count of every co-rated pair with `item_a` < `item_b`."""
    return compute_cosine_scores(pair_moments(ratings))


def is_strong(
    cosine_col: str = "cosine_score",
    count_col: str = "num_pairs",
    min_score: float = MIN_COSINE,
    min_pairs: int = MIN_RATERS,
) -> Column:
    return (F.col(count_col) > min_pairs) & (F.col(cosine_col) > min_score)


def filter_strong_pairs(
    similarity: DataFrame, min_score: float = MIN_COSINE, min_pairs: int = MIN_RATERS
) -> DataFrame:
    return similarity.filter(is_strong(min_score=min_score, min_pairs=min_pairs))


def get_frequent_items(ratings: DataFrame, min_pairs: int = MIN_RATERS) -> DataFrame:
    """Return the items with enough raters to be eligible for a strong pair."""
    return count_ratings_by_item(ratings).filter(F.col("n_ratings") > min_pairs)


def compute_strong_pairs(
    ratings: DataFrame, min_score: float = MIN_COSINE, min_pairs: int = MIN_RATERS
) -> DataFrame:
    """Compute exactly the strong rows of `item_similarity`, first pruning long-tail items that cannot qualify."""
    frequent_items = materialize(
        get_frequent_items(ratings, min_pairs).select("item_id")
    )
    return filter_strong_pairs(
        item_similarity(join_lookup(ratings, frequent_items, "item_id", "semi")),
        min_score,
        min_pairs,
    )


def get_recent_ratings(ratings: DataFrame, n: int = 100) -> DataFrame:
    """Return each user's `n` latest ratings, so that users with long histories do not dominate the similarity."""
    return top_k(ratings, ["user_id"], [F.desc_nulls_last("ts"), "item_id"], n).drop(
        "rank"
    )


def sample_edges(
    similarity: DataFrame, fraction: float = TEST_FRACTION, seed: int = MODEL_SEED
) -> DataFrame:
    """Sample item pairs deterministically. Each sampled pair still reflects all of its common raters."""
    return similarity.filter(is_held_out(seed, fraction, PAIR_KEY))


def get_top_edges(similarity: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` most similar pairs as ranked graph edges from lower to higher id, with two-decimal labels."""
    sort_cols = [F.desc("cosine_score"), *PAIR_KEY]
    top_pairs = similarity.orderBy(*sort_cols).limit(n)
    return top_pairs.select(
        F.col("item_a").alias("src"),
        F.col("item_b").alias("dst"),
        F.row_number().over(Window.orderBy(*sort_cols)).alias("rank"),
        F.col("cosine_score").alias("weight"),
        F.format_string("%.2f", "cosine_score").alias("label"),
    )


def neighbors(similarity: DataFrame, direction: str = "both") -> DataFrame:
    """Expand pairs to (item_id, neighbor_id, ...) in 'both' directions, or only from lower to higher id ('upper')."""
    if direction not in ("both", "upper"):
        raise ValueError(f"direction must be 'both' or 'upper', not {direction!r}")
    endpoints = [PAIR_KEY, PAIR_KEY[::-1]] if direction == "both" else [PAIR_KEY]
    edges = [
        F.struct(F.col(item).alias("item_id"), F.col(neighbor).alias("neighbor_id"))
        for item, neighbor in endpoints
    ]
    return similarity.select(
        F.inline(F.array(*edges)),
        *[name for name in similarity.columns if name not in PAIR_KEY],
    )


def get_nearest_neighbors(similarity: DataFrame, k: int = 10) -> DataFrame:
    """Return each item's `k` most similar items with their rank, breaking ties by lower id."""
    return top_k(
        neighbors(similarity), ["item_id"], [F.desc("cosine_score"), "neighbor_id"], k
    )


def get_max_cosine_per_item(
    similarity: DataFrame, direction: str = "upper"
) -> DataFrame:
    """Return each item's highest cosine similarity to any neighbour, as (item_id, best_cosine)."""
    return (
        neighbors(similarity, direction)
        .groupBy("item_id")
        .agg(F.max("cosine_score").alias("best_cosine"))
    )


def diff_strong_pairs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the pairs that are strong in either similarity table, labelled 'entered', 'left' or 'stayed'."""

    def prefix_columns(similarity, prefix):
        return similarity.withColumnsRenamed(
            {"cosine_score": f"{prefix}_cosine", "num_pairs": f"{prefix}_num_pairs"}
        )

    joined = prefix_columns(old, "old").join(
        prefix_columns(new, "new"), PAIR_KEY, "full"
    )
    was_strong, is_now_strong = (
        is_strong(f"{prefix}_cosine", f"{prefix}_num_pairs")
        for prefix in ("old", "new")
    )
    outcome = (
        F.when(was_strong & is_now_strong, "stayed")
        .when(was_strong, "left")
        .when(is_now_strong, "entered")
    )
    compared = joined.fillna(0, ["old_num_pairs", "new_num_pairs"]).withColumn(
        "outcome", outcome
    )
    return compared.filter(F.col("outcome").isNotNull())

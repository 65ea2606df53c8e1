"""Item-based collaborative filtering: recommendations and rating predictions from an item similarity table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmatch.functions.scores import is_relevant
from reelmatch.kernels.arrays import unbundle_rows
from reelmatch.kernels.blocks import block_predictions
from reelmatch.kernels.neighbors import TopNeighbors
from reelmatch.operators.catalog import attach_titles
from reelmatch.operators.pairs import PAIR_KEY, ItemTiling, choose_tiling
from reelmatch.operators.ratings import (
    RATING_KEY,
    count_ratings_by_item,
    filter_relevant_ratings,
)
from reelmatch.operators.similarity import (
    get_max_cosine_per_item,
    get_nearest_neighbors,
    neighbors,
)
from reelmatch.scaling.bundles import bundled
from reelmatch.scaling.joins import (
    choose_join_strategy,
    join_lookup,
    apply_bloom_filter,
    salted_join,
)
from reelmatch.scaling.limits import (
    BROADCAST_BYTES,
    MAX_ROWS_PER_TASK,
    fits_broadcast,
    estimate_task_count,
)
from reelmatch.scaling.ordering import running_count, top_k, with_running_aggregates
from reelmatch.scaling.scratch import materialize, materialize_if_shuffled

LIKED_SCHEMA = (
    "user_id long, rank int, item_id long, liked_item_id long, cosine_score double"
)
PARTIAL_SUMS_SCHEMA = "user_id long, item_id long, rating double, n_neighbors long, weight double, weighted double"

# For top-k recommendations, broadcast up to k * TOP_EDGES_PER_RANK neighbours per item, at TOP_EDGE_BYTES each.
TOP_EDGES_PER_RANK = 8
TOP_EDGE_BYTES = 24
# Neighbour lists are split into pages of this size, so a join fetches only the top of a long list.
PAGE_SIZE = 16
# Target rows per bundle when joining an item's rows to its neighbours. Reduced as needed to give each task several.
BUNDLE_ROWS = 256
BUNDLES_PER_TASK = 4


def join_neighbors(
    df: DataFrame, similarity: DataFrame, direction: str = "upper"
) -> DataFrame:
    """Join each row to every neighbour of its item. Rows whose item has no neighbour are dropped.

    The join can fan out to hundreds of times the input size, so partitions are sized by output row count.
    Output is emitted one bundle and neighbour at a time. The edge columns then form long runs and the input columns
    repeat a short sequence, both of which compress to a fraction of a byte per row in a columnar file.
    """
    spark = df.sparkSession
    df, edges = materialize(df), materialize(neighbors(similarity, direction))
    n_rows = F.col("n_ratings") * F.col("degree")
    n_bundles = F.ceil(
        F.greatest(
            F.col("n_ratings") / BUNDLE_ROWS,
            n_rows * BUNDLES_PER_TASK / MAX_ROWS_PER_TASK.of(spark),
        )
    )
    fan_out = count_ratings_by_item(df).join(_degrees(edges), "item_id")
    fan_out = materialize(
        fan_out.select("item_id", n_rows.alias("n_rows"), n_bundles.alias("n_bundles"))
    )
    n_tasks = estimate_task_count(spark, fan_out.agg(F.sum("n_rows")).first()[0] or 0)

    with_row_id = df.select(
        "item_id",
        F.struct("*").alias("row"),
        F.monotonically_increasing_id().alias("row_no"),
    )
    bundle_id = F.pmod(F.xxhash64("row_no"), "n_bundles").alias("_bundle")
    bundles = join_lookup(with_row_id, fan_out, "item_id").groupBy("item_id", bundle_id)
    bundles = bundles.agg(F.collect_list("row").alias("_rows"))
    if fits_broadcast(edges):
        joined = bundles.repartition(n_tasks).join(F.broadcast(edges), "item_id")
    else:
        joined = salted_join(
            bundles, edges, "item_id", key_rows=fan_out, n_tasks=n_tasks
        )
    input_cols = [
        F.col("_row")[name].alias(name) for name in df.columns if name != "item_id"
    ]
    return joined.withColumn("_row", F.explode("_rows")).select(
        "item_id", *input_cols, *edges.columns[1:]
    )


def _degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy("item_id").agg(F.count("*").alias("degree"))


def with_best_cosine(
    df: DataFrame, similarity: DataFrame, direction: str = "upper"
) -> DataFrame:
    """Add `best_cosine`, the item's highest similarity to a neighbour. Rows whose item has no neighbour are dropped."""
    max_cosines = materialize(get_max_cosine_per_item(similarity, direction))
    return join_lookup(df, max_cosines, "item_id").select(*df.columns, "best_cosine")


def _top_k_titles(df: DataFrame, group_col: str, k: int, *extra_cols: str) -> DataFrame:
    """Deduplicate titles per group, keeping each column's maximum, and return the top `k` by cosine similarity."""
    deduplicated = df.groupBy(group_col, "title").agg(
        *[F.max(name).alias(name) for name in ("cosine_score", *extra_cols)]
    )
    ranked = top_k(
        deduplicated,
        [group_col],
        [F.desc("cosine_score"), F.asc_nulls_last("title")],
        k,
    )
    return ranked.select(group_col, "rank", "title", "cosine_score", *extra_cols)


def neighbor_titles(
    seeds: DataFrame,
    similarity: DataFrame,
    movies: DataFrame,
    k: int = 10,
    direction: str = "upper",
) -> DataFrame:
    """Return each user's `k` titles most similar to any of their seed items. Unknown titles collapse to one null.

    A title in a user's top `k` is also in the top `k` of the seed that produced its score, so only the top `k`
    titles per item are joined to the seeds. If those can be broadcast, which also bounds the candidates per user,
    the seeds are repartitioned by user first to avoid shuffling the candidates.
    """
    with_titles = attach_titles(
        neighbors(similarity, direction), movies, on="neighbor_id"
    )
    top_titles = materialize(_top_k_titles(with_titles, "item_id", k).drop("rank"))
    seeds = materialize_if_shuffled(seeds.select(*RATING_KEY))
    if not fits_broadcast(top_titles):
        return _top_k_titles(salted_join(seeds, top_titles, "item_id"), "user_id", k)
    seeds = seeds.repartition(
        estimate_task_count(seeds.sparkSession, seeds.count() * k), "user_id"
    )
    return _top_k_titles(seeds.join(F.broadcast(top_titles), "item_id"), "user_id", k)


def seed_titles(
    seeds: DataFrame,
    similarity: DataFrame,
    movies: DataFrame,
    k: int = 10,
    direction: str = "upper",
) -> DataFrame:
    """Return each user's top `k` seed titles by nearest-neighbour similarity, with the highest rating per title."""
    scored = with_best_cosine(seeds, similarity, direction).withColumnRenamed(
        "best_cosine", "cosine_score"
    )
    return _top_k_titles(attach_titles(scored, movies), "user_id", k, "rating")


def _page_index(position: Column) -> Column:
    return F.floor((position - 1) / PAGE_SIZE)


def similar_to_liked(
    ratings: DataFrame, similarity: DataFrame, k: int = 10
) -> DataFrame:
    """Return each user's `k` unrated items most similar to an item they liked, with the source `liked_item_id`.

    The top neighbours of every item are broadcast, which resolves nearly all users with a map-side lookup.
    Users who need more neighbours, or all users if the catalog is too large, fall back to joins on the full lists.
    """
    spark = ratings.sparkSession
    similarity = materialize(similarity.select(*PAIR_KEY, "cosine_score"))
    graph_items = materialize(neighbors(similarity).select("item_id").distinct())
    depth = min(
        TOP_EDGES_PER_RANK * k,
        BROADCAST_BYTES.of(spark) // (TOP_EDGE_BYTES * max(graph_items.count(), 1)),
    )
    if depth <= k:
        return _similar_to_liked_by_joins(ratings, similarity, k)

    top_neighbors = get_nearest_neighbors(similarity, depth).drop("rank").toArrow()
    top_neighbors = spark.sparkContext.broadcast(TopNeighbors(top_neighbors, depth))

    def recommend_partition(bundles):
        for histories in unbundle_rows(bundles):
            yield from top_neighbors.value.best_unrated(histories, k)

    rated = join_lookup(ratings, graph_items, "item_id", "semi")
    key_cols = [F.col(key).cast("long") for key in RATING_KEY]
    rated = rated.select(*key_cols, is_relevant().eqNullSafe(True).alias("liked"))
    results = materialize(
        bundled(rated, "user_id", ratings.count()).mapInArrow(
            recommend_partition, LIKED_SCHEMA
        )
    )
    resolved = results.filter(F.col("rank") > 0)
    fallback_users = results.filter(F.col("rank") == 0).select("user_id")
    if fallback_users.isEmpty():
        return resolved
    return resolved.unionByName(
        _similar_to_liked_by_joins(
            join_lookup(ratings, fallback_users, "user_id", "semi"), similarity, k
        )
    )


def _similar_to_liked_by_joins(
    ratings: DataFrame, similarity: DataFrame, k: int
) -> DataFrame:
    """Compute `similar_to_liked` using only joins.

    Joining every liked item to all its edges would fan out the ratings by the degree of the popular movies.
    Two exact bounds prune the candidates. First, a user with n rated items in the graph has k unrated ones among
    the top k + n - 1 neighbours of any liked item, which limits the search depth. Second, the strongest edge at
    that depth across the user's lists is a cutoff that all of their top k meet, so pages beyond it are skipped.
    """
    # Encode each edge's sort order as a single global rank to keep the candidate rows narrow.
    edges = materialize(neighbors(similarity))
    edges = with_running_aggregates(
        edges,
        [],
        [F.desc("cosine_score"), "neighbor_id", "item_id"],
        edge_no=running_count(),
    )
    edges = materialize(
        with_running_aggregates(edges, ["item_id"], ["edge_no"], place=running_count())
    )
    rated = join_lookup(ratings, materialize(_degrees(edges)), "item_id")
    depths = materialize(
        rated.groupBy("user_id").agg((F.count("*") + k - 1).alias("depth"))
    )
    join_users = choose_join_strategy(
        depths, key_rows=depths.withColumnRenamed("depth", "n_rows")
    )
    liked = materialize(
        join_users(
            filter_relevant_ratings(rated).select(*RATING_KEY, "degree"),
            depths,
            "user_id",
        )
    )
    join_edges = choose_join_strategy(
        edges, key_rows=liked.groupBy("item_id").agg(F.count("*").alias("n_rows"))
    )

    edges_at_depth = join_edges(
        liked.withColumn("place", F.col("depth")), edges, ["item_id", "place"]
    )
    cutoffs = materialize(
        edges_at_depth.groupBy("user_id").agg(F.min("edge_no").alias("cutoff"))
    )

    def is_within_cutoff(edge_no: Column) -> Column:
        return F.col("cutoff").isNull() | (edge_no <= F.col("cutoff"))

    pages = edges.groupBy("item_id", _page_index(F.col("place")).alias("page"))
    entries = F.collect_list(F.struct("neighbor_id", "edge_no")).alias("entries")
    pages = pages.agg(F.min("edge_no").alias("best_edge"), entries)
    page_numbers = F.explode(
        F.sequence(F.lit(0), _page_index(F.least("depth", "degree")))
    )
    page_requests = join_users(liked, cutoffs, "user_id", "left").withColumn(
        "page", page_numbers
    )
    candidate_pages = join_edges(page_requests, pages, ["item_id", "page"]).filter(
        is_within_cutoff(F.col("best_edge"))
    )
    candidate_edges = candidate_pages.select("user_id", F.inline("entries")).filter(
        is_within_cutoff(F.col("edge_no"))
    )

    # Exclude already rated items by giving them the sentinel edge_no 0, which sorts before every real edge.
    candidates = candidate_edges.select("user_id", "neighbor_id", "edge_no").union(
        rated.select(*RATING_KEY, F.lit(0))
    )
    best_edges = (
        candidates.groupBy("user_id", "neighbor_id")
        .agg(F.min("edge_no").alias("edge_no"))
        .filter(F.col("edge_no") > 0)
    )
    top_k_edges = top_k(best_edges.drop("neighbor_id"), ["user_id"], ["edge_no"], k)
    item_cols = F.col("neighbor_id").alias("item_id"), F.col("item_id").alias(
        "liked_item_id"
    )
    return join_lookup(top_k_edges, edges, "edge_no").select(
        "user_id", "rank", *item_cols, "cosine_score"
    )


def predict_from_neighbors(
    train: DataFrame, test: DataFrame, similarity: DataFrame
) -> DataFrame:
    """Predict each test rating as the cosine-weighted mean of the user's train ratings of neighbouring items.

    Test ratings are joined to the user's history, which is usually far shorter than an item's neighbour list,
    and the resulting pairs are joined to the similarity table. If that needs a shuffle, a Bloom filter first
    drops most pairs without an edge, and the edges' co-rating counts identify the hot keys to salt.
    With many ratings per item, ratings and edges are co-partitioned by item block instead, so pairs are never
    materialized as rows.
    """
    edges = neighbors(
        materialize(similarity.select(*PAIR_KEY, "cosine_score", "num_pairs"))
    )
    graph_items = materialize(edges.select("item_id").distinct())
    join = choose_join_strategy(graph_items)
    train, test = (
        join(df.select(*RATING_KEY, "rating"), graph_items, "item_id", "semi")
        for df in (train, test)
    )
    tiling = choose_tiling(train.unionByName(test))
    if isinstance(tiling, ItemTiling):
        return _predict_by_blocks(tiling, train, test, edges)
    pairs = tiling.join(test, train, F.col("item_a") != F.col("item_b"))
    edges = edges.toDF(*PAIR_KEY, "cosine_score", "n_rows")
    if fits_broadcast(edges):
        weighted = pairs.join(F.broadcast(edges), PAIR_KEY)
    else:
        weighted = salted_join(
            apply_bloom_filter(pairs, edges, PAIR_KEY), edges, PAIR_KEY, key_rows=edges
        )
    return weighted.groupBy(
        "user_id", F.col("item_a").alias("item_id"), F.col("rating_a").alias("rating")
    ).agg(
        F.count("*").alias("n_neighbors"),
        F.try_divide(
            F.sum(F.col("cosine_score") * F.col("rating_b")), F.sum("cosine_score")
        ).alias("prediction"),
    )


def _predict_by_blocks(
    tiling: ItemTiling, train: DataFrame, test: DataFrame, edges: DataFrame
) -> DataFrame:
    # Null test ratings are encoded as NaN for packing and restored afterwards.
    nan = F.lit(float("nan"))
    test = test.withColumns({"rating": F.coalesce("rating", nan), "asked": F.lit(True)})
    ratings = train.withColumn("asked", F.lit(False)).unionByName(test)
    test_user_id = (
        F.when(F.col("asked"), F.col("user_id"))
        .otherwise(0)
        .cast("long")
        .alias("asker")
    )
    tiles = tiling.pack(ratings, F.col("asked"), test_user_id)

    edge_cols = [
        F.col("item_id").cast("long"),
        F.col("neighbor_id").cast("long"),
        F.col("cosine_score").cast("double"),
    ]
    edges = (
        edges.select(*edge_cols)
        .toDF(*PAIR_KEY, "cosine_score")
        .dropna()
        .filter(F.col("item_a") != F.col("item_b"))
    )
    block_cols = [
        tiling.block_of(f"item_{suffix}").alias(f"block_{suffix}") for suffix in "ab"
    ]
    bundle_agg = F.struct(
        *[F.collect_list(name).alias(name) for name in edges.columns]
    ).alias("edges")
    edges_with_blocks = edges.select("*", *block_cols).filter(
        F.col("block_a") <= F.col("block_b")
    )
    bundles = (
        edges_with_blocks.groupBy("block_a", "block_b", "item_a")
        .agg(bundle_agg)
        .drop("item_a")
    )

    tile_rows = tiles.unionByName(
        bundles.withColumn("slice", tiling.each_slice()), allowMissingColumns=True
    )
    tile_rows = tiling.deal(tile_rows).sortWithinPartitions(F.col("edges").isNull())
    blocks_bc = tiling.blocks
    partial_sums = tile_rows.mapInArrow(
        lambda batches: block_predictions(batches, blocks_bc.value), PARTIAL_SUMS_SCHEMA
    )
    prediction = F.try_divide(F.sum("weighted"), F.sum("weight")).alias("prediction")
    per_rating = partial_sums.repartition("user_id").groupBy(
        *RATING_KEY, F.nullif("rating", nan).alias("rating")
    )
    return per_rating.agg(F.sum("n_neighbors").alias("n_neighbors"), prediction)

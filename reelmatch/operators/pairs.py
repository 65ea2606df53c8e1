"""Co-rated item pairs and the aggregates (moments) used to compute their similarity.

A history of n ratings has n(n-1)/2 pairs, so one heavy user can cause severe skew. Long histories are
therefore split into blocks, and each pair of blocks is a tile with its own shuffle key. No group holds
more than two blocks of a history, and every pair is still counted.

With many ratings per item, every task would shuffle partial sums for mostly the same pairs. In that case the
catalog is split into blocks instead, and the shuffle moves the ratings, which are far fewer than their pairs.
"""

import math
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmatch.kernels.blocks import Block, block_moments, pack_tiles
from reelmatch.kernels.moments import SUMS, partial_moments
from reelmatch.operators.ratings import RATING_KEY, count_ratings_by_item
from reelmatch.scaling.bundles import bundled
from reelmatch.scaling.joins import choose_join_strategy
from reelmatch.scaling.limits import (
    BROADCAST_BYTES,
    HISTORY_BLOCK_SIZE,
    PAIR_BYTES,
    MAX_ROWS_PER_TASK,
    WORD_BYTES,
    measure_size,
    estimate_task_count,
)
from reelmatch.scaling.scratch import materialize

PAIR_KEY = ["item_a", "item_b"]
MOMENTS_SCHEMA = "item_a long, item_b long, sum_aa double, sum_bb double, sum_ab double, num_pairs long"
PACKED_TILES_SCHEMA = "block_a long, block_b long, sign long, left binary, right binary"

# Number of rating multiplications that cost as much as processing one shuffled row.
PRODUCTS_PER_ROW = 32
# History lengths are estimated by sampling about this many ratings per full block.
SAMPLED_RATINGS_PER_BLOCK = 32
# Minimum number of catalog blocks, so a hot item's pairs are spread over at least this many tasks.
MIN_ITEM_BLOCKS = 8
# Number of packed ratings that take as much space as one shuffled row of partial sums.
PACKED_RATINGS_PER_ROW = 8
# Packed ratings are streamed, so a task can process this multiple of the usual row limit.
PACKED_TASK_FACTOR = 64


class Tiling:
    """Partitioning strategy that splits user histories into tiles and sets the task count for their pairs.

    Its methods accept the original ratings or any subset. The result does not depend on the split, so history
    lengths are estimated from a sample to avoid shuffling all ratings.
    """

    def __init__(self, ratings: DataFrame):
        block_size = HISTORY_BLOCK_SIZE.of(ratings.sparkSession)
        sample_rate = min(1.0, SAMPLED_RATINGS_PER_BLOCK / block_size)
        history_length = F.col("count") / sample_rate
        n_other_items = (F.col("count") - 1) / sample_rate
        histories = (
            ratings.select("user_id")
            .sample(sample_rate, seed=0)
            .groupBy("user_id")
            .count()
        )
        histories = histories.withColumn(
            "n_blocks", F.ceil(history_length / block_size)
        )
        cost = history_length * (
            F.col("n_blocks") + n_other_items / 2 / PRODUCTS_PER_ROW
        )
        totals = [
            F.zeroifnull(F.sum(expr))
            for expr in (cost, history_length, history_length * n_other_items / 2)
        ]
        max_blocks, total_cost, self.n_ratings, self.n_products = histories.agg(
            F.max("n_blocks"), *totals
        ).first()
        self._n_tasks = estimate_task_count(ratings.sparkSession, total_cost)
        self._long_histories = None
        if (max_blocks or 0) > 1:
            self._long_histories = materialize(
                histories.filter(F.col("n_blocks") > 1).drop("count")
            )
            self._join = choose_join_strategy(self._long_histories)

    def tiles(self, ratings: DataFrame, *extra_cols: Column) -> DataFrame:
        """Replicate each rating, with `extra_cols`, to every tile it belongs to. No tile spans two partitions."""
        block = F.col("block")
        other_block = F.col("other_block")
        columns = (
            "user_id",
            (
                F.least(block, other_block) * F.col("n_blocks")
                + F.greatest(block, other_block)
            ).alias("tile"),
            (block > other_block).alias("side"),
            (block < other_block).alias("partner_side"),
            "item_id",
            F.col("rating").cast("double"),
        )
        return (
            self._with_blocks(ratings)
            .select(*columns, *extra_cols)
            .repartition(self._n_tasks, "user_id", "tile")
        )

    def sum_tiles(
        self, tiles: DataFrame, only_chosen: bool = False, min_product: float = 0.0
    ) -> DataFrame:
        """Compute `tile_moments` for all pairs or, with `only_chosen`, for those with a rating flagged `chosen`."""
        return tile_moments(
            tiles, F.col("chosen") if only_chosen else F.lit(True), min_product
        )

    def changes(self, histories: DataFrame, is_changed: Column) -> DataFrame:
        """Compute the `new_rating` moments minus the `old_rating` moments for pairs with a changed rating."""
        snapshots = (
            histories.withColumn("rating", F.col(name))
            for name in ("old_rating", "new_rating")
        )
        tiles = (
            self.tiles(snapshot.dropna(subset="rating"), is_changed.alias("chosen"))
            for snapshot in snapshots
        )
        old, new = (
            self.sum_tiles(snapshot_tiles, only_chosen=True) for snapshot_tiles in tiles
        )
        return _sum_moments_by_pair(
            new.unionByName(old.withColumns({name: -F.col(name) for name in SUMS}))
        )

    def join(self, left: DataFrame, right: DataFrame, condition: Column) -> DataFrame:
        """Join `left` (a) to `right` (b) by user and filter on `condition`.

        Returns (user_id, item_a, item_b, rating_a, rating_b).
        """
        # Spark optimizes away constant join keys, which would cause a second shuffle on the remaining key.
        join_keys = (
            ["user_id"]
            if self._long_histories is None
            else ["user_id", "block_a", "block_b"]
        )

        def prepare_side(ratings, suffix, other_suffix):
            renames = {
                "block": f"block_{suffix}",
                "other_block": f"block_{other_suffix}",
            }
            renames |= {"item_id": f"item_{suffix}", "rating": f"rating_{suffix}"}
            return (
                self._with_blocks(ratings)
                .withColumnsRenamed(renames)
                .repartition(self._n_tasks, *join_keys)
            )

        pairs = prepare_side(left, "a", "b").join(
            prepare_side(right, "b", "a").hint("merge"), join_keys
        )
        return pairs.filter(condition).select(
            "user_id", *PAIR_KEY, "rating_a", "rating_b"
        )

    def _with_blocks(self, ratings: DataFrame) -> DataFrame:
        """Assign each rating a `block` and replicate it for every `other_block` of the same history."""
        ratings = ratings.withColumns(
            {key: F.col(key).cast("long") for key in RATING_KEY}
        )
        if self._long_histories is None:
            return ratings.withColumns(
                {"n_blocks": F.lit(1), "block": F.lit(0), "other_block": F.lit(0)}
            )
        n_blocks = F.coalesce("n_blocks", F.lit(1))
        with_block_count = self._join(
            ratings, self._long_histories, "user_id", "left"
        ).withColumn("n_blocks", n_blocks)
        with_block_id = with_block_count.withColumn(
            "block", F.pmod(F.xxhash64("item_id"), "n_blocks")
        )
        return with_block_id.withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
        )


class ItemTiling:
    """Like `Tiling`, but a tile is a pair of catalog blocks, and its task aggregates all item pairs between them.

    Each rating is packed into about two bytes and shuffled once per block; no partial sums are shuffled. The
    exception is a tile too large for one task: its users are split across several, and Spark merges their sums.
    """

    def __init__(self, item_counts: DataFrame, n_blocks: int, n_ratings: float):
        spark = item_counts.sparkSession
        self._n_blocks = n_blocks
        self._n_ratings = n_ratings
        self._n_slices = math.ceil(
            2
            * n_ratings
            / n_blocks
            / (PACKED_TASK_FACTOR * MAX_ROWS_PER_TASK.of(spark))
        )
        items = item_counts.select(
            F.col("item_id").cast("long"), "n_ratings", self.block_of("item_id")
        ).toArrow()
        items = items.sort_by([("n_ratings", "descending"), ("item_id", "ascending")])
        item_ids, weights, block_ids = (column.to_numpy() for column in items.columns)
        blocks = [
            Block(item_ids[block_ids == i], weights[block_ids == i])
            for i in range(n_blocks)
        ]
        self.blocks = spark.sparkContext.broadcast(blocks)

    def block_of(self, item_col: str) -> Column:
        return F.pmod(F.xxhash64(F.col(item_col).cast("long")), F.lit(self._n_blocks))

    def each_slice(self) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(self._n_slices - 1)))

    def tiles(self, ratings: DataFrame, *extra_cols: Column) -> DataFrame:
        """Pack the ratings and partition them by tile.

        Of `extra_cols`, only `chosen` is kept. An item's weight is its rating count.
        """
        projected = ratings.select(*RATING_KEY, "rating", *extra_cols)
        chosen = F.col("chosen") if "chosen" in projected.columns else F.lit(True)
        return self.deal(self.pack(projected, chosen, only_chosen=False))

    def pack(
        self,
        ratings: DataFrame,
        chosen: Column,
        *extra_cols: Column,
        only_chosen: bool = True,
    ) -> DataFrame:
        """Pack the ratings with `pack_tiles` and tag each output row with its `slice` of the users."""
        key_cols = [F.col(key).cast("long") for key in RATING_KEY]
        rows = ratings.select(
            *key_cols,
            F.col("rating").cast("double"),
            chosen.alias("chosen"),
            *extra_cols,
        )
        bundles = bundled(rows, "user_id", self._n_ratings)
        blocks_bc = self.blocks
        packed = bundles.mapInArrow(
            lambda batches: pack_tiles(batches, blocks_bc.value, only_chosen),
            PACKED_TILES_SCHEMA,
        )
        return packed.withColumn("slice", F.spark_partition_id() % self._n_slices)

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition so that each `slice` of each tile (`block_a` <= `block_b`) has its own partition."""
        tile_id = F.col("block_b") * (F.col("block_b") + 1) / 2 + F.col("block_a")
        n_tasks = math.comb(self._n_blocks + 1, 2) * self._n_slices
        return rows.repartitionById(
            n_tasks, (tile_id * self._n_slices + F.col("slice")).cast("int")
        )

    def sum_tiles(
        self, tiles: DataFrame, only_chosen: bool = False, min_product: float = 0.0
    ) -> DataFrame:
        """Like `Tiling.sum_tiles`, except that `item_a` is always the lower id."""
        blocks_bc = self.blocks
        compute_moments = partial(
            block_moments, only_chosen=only_chosen, min_product=min_product
        )
        sums = tiles.mapInArrow(
            lambda batches: compute_moments(batches, blocks_bc.value), MOMENTS_SCHEMA
        )
        return (
            sums
            if self._n_slices == 1
            else _sum_moments_by_pair(sums.repartition(*PAIR_KEY))
        )

    def changes(self, histories: DataFrame, is_changed: Column) -> DataFrame:
        """Like `Tiling.changes`, in one pass over the old and new ratings. Pairs with unchanged sums are omitted."""
        old, new = (
            F.coalesce(name, F.lit(math.inf)) for name in ("old_rating", "new_rating")
        )
        packed = self.pack(
            histories.withColumn("rating", new), is_changed, old.alias("old_rating")
        )
        return self.sum_tiles(self.deal(packed), only_chosen=True)


def choose_tiling(ratings: DataFrame) -> Tiling | ItemTiling:
    """Return the tiling with the lower estimated shuffle cost.

    `ItemTiling` is only chosen if the catalog, and therefore every user history, fits in task memory.
    """
    spark = ratings.sparkSession
    user_tiling = Tiling(ratings)
    if user_tiling.n_ratings <= MAX_ROWS_PER_TASK.of(spark):
        return user_tiling
    item_counts = materialize(count_ratings_by_item(ratings))
    catalog_size = measure_size(item_counts)
    block_size = math.sqrt(PAIR_BYTES.of(spark) / (len(SUMS) * WORD_BYTES))
    blocks_for_parallelism = math.sqrt(2 * spark.sparkContext.defaultParallelism)
    n_blocks = math.ceil(
        max(MIN_ITEM_BLOCKS, blocks_for_parallelism, catalog_size.rows / block_size)
    )
    cost = (
        n_blocks * user_tiling.n_ratings / PACKED_RATINGS_PER_ROW
        + catalog_size.rows**2 / 2 / PRODUCTS_PER_ROW
    )
    if catalog_size.bytes > BROADCAST_BYTES.of(spark) or cost > user_tiling.n_products:
        return user_tiling
    return ItemTiling(item_counts, n_blocks, user_tiling.n_ratings)


def tile_moments(
    tiles: DataFrame, chosen: Column, min_product: float = 0.0
) -> DataFrame:
    """Compute the moments of the pairs in `Tiling.tiles` that have a `chosen` rating.

    Each task multiplies its part of the rating matrix with itself, so per-user pairs are never materialized as rows.
    The partial sums are shuffled on both item ids, which spreads a hot item over all tasks, and Spark pushes any
    later filter on the two ids down below that shuffle.

    If the tiles have a `weight` per item, `item_a` is the item with the higher weight instead of the lower id, and
    pairs whose weight product is below `min_product` are skipped.
    """
    compute_moments = partial(partial_moments, min_product=min_product)
    partial_sums = tiles.withColumn("chosen", chosen).mapInArrow(
        compute_moments, MOMENTS_SCHEMA
    )
    # A task rarely emits the same pair twice, so map-side aggregation would gain nothing.
    return _sum_moments_by_pair(partial_sums.repartition(*PAIR_KEY))


def build_co_ratings(ratings: DataFrame) -> DataFrame:
    """Return one row per user and co-rated pair (`item_a` < `item_b`). Not needed to compute similarity."""
    return Tiling(ratings).join(ratings, ratings, F.col("item_a") < F.col("item_b"))


def with_rating_products(pairs: DataFrame) -> DataFrame:
    """Add the squared ratings `aa` and `bb` and the rating product `ab` to the output of `build_co_ratings`."""
    a, b = F.col("rating_a"), F.col("rating_b")
    return pairs.withColumns({"aa": a * a, "bb": b * b, "ab": a * b})


def _sum_moments_by_pair(moments: DataFrame) -> DataFrame:
    return moments.groupBy(*PAIR_KEY).agg(*[F.sum(name).alias(name) for name in SUMS])


def add_moments(moments: DataFrame) -> DataFrame:
    """Merge the moments of disjoint sets of users, or moments and their deltas, into one row per pair."""
    return _sum_moments_by_pair(moments).filter(F.col("num_pairs") > 0)


def pair_moments(ratings: DataFrame) -> DataFrame:
    """Compute the co-rating count and the sums of the `with_rating_products` columns for each co-rated item pair."""
    tiling = choose_tiling(ratings)
    return tiling.sum_tiles(tiling.tiles(ratings))


def compute_moment_deltas(histories: DataFrame) -> DataFrame:
    """Compute the deltas to add to the moments when ratings change from `old_rating` to `new_rating`.

    `histories` must contain every item of the affected users, changed or not; null means not rated.
    Only pairs with a changed rating are processed.
    """
    return choose_tiling(histories).changes(
        histories, ~F.col("old_rating").eqNullSafe(F.col("new_rating"))
    )

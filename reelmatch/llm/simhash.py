"""SimHash near-duplicate detection, using a grid range join on the bit counts of fingerprint segments.

Flipping a bit changes one segment's count by one, so the Manhattan distance between two count vectors is a
lower bound on the Hamming distance between their fingerprints. `Grids` turns that bound into equi-join keys.
"""

import itertools
import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmatch.llm.components import LINK_SCHEMA, find_components
from reelmatch.llm.kernels.batches import (
    flatten_bytes,
    list_offsets,
    lengths_to_offsets,
    slices_by_weight,
    split_words,
    text_slices,
)
from reelmatch.llm.kernels.forest import star_links, union_sets
from reelmatch.llm.tables import as_long, as_text, row_struct
from reelmatch.scaling.joins import join_lookup
from reelmatch.scaling.limits import Limit
from reelmatch.scaling.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 1 << 15
POINT_BATCH_SIZE = 1 << 16
# Shuffling one row costs about as much as this many fingerprint comparisons within a task.
COMPARISONS_PER_ROW = 32
# To limit skew, grid cells with more fingerprints than this are split into blocks. Each block pair is compared separately.
CELL_BLOCK = Limit("spark.reelmatch.cellBlock", 1024)


@dataclass(frozen=True)
class Grids:
    """Shifted grids over segment count vectors, such that nearby vectors share a cell in at least one grid.

    A boundary separates consecutive counts on each axis, and boundaries are assigned colours round-robin. Each grid
    omits the boundaries of `max_bits` colours. Vectors at Manhattan distance d are separated by d boundaries, so for
    d <= `max_bits` some grid omits all of them. Increasing `spare_colours` gives more grids with finer cells: with
    `max_bits=2`, 3 gives 10 grids that distinguish about 10^8 fingerprints, and 6 gives 28 grids for 10^10.
    `spare_colours` and `segment_bits` only affect performance. Use `sized_for` to tune the former to the corpus size.
    """

    max_bits: int = 2
    segment_bits: int = 2
    spare_colours: int = 3

    def __post_init__(self):
        if (
            self.max_bits < 0
            or self.spare_colours < 1
            or self.segment_bits not in (2, 4, 8, 16, 32)
        ):
            raise ValueError(f"cannot lay out {self}")

    def position(self, fingerprint: Column) -> Column:
        """Encode segment counts in unary, one bit per boundary, so Hamming distance equals their Manhattan distance."""
        segments = []
        for start in range(0, FINGERPRINT_BITS, self.segment_bits):
            count = F.bit_count(
                F.shiftrightunsigned(fingerprint, start).bitwiseAND(
                    (1 << self.segment_bits) - 1
                )
            )
            segments.append(
                F.shiftleft(
                    F.call_function("shiftleft", F.lit(1).cast("long"), count) - 1,
                    start,
                )
            )
        return reduce(lambda left, right: left.bitwiseOR(right), segments)

    def cells(self, position: Column) -> Column:
        """Return an array with the position's cell key in each grid."""
        cell_keys = []
        for grid_index, boundary_mask in enumerate(self.walls()):
            signed_mask = int.from_bytes(boundary_mask.to_bytes(8), signed=True)
            cell_keys.append(
                F.xxhash64(
                    F.lit(grid_index),
                    position.bitwiseAND(F.lit(signed_mask).cast("long")),
                )
            )
        return F.array(*cell_keys)

    def walls(self) -> list[int]:
        """Return a bitmask of the cell boundaries in each grid."""
        n_colours = self.max_bits + self.spare_colours
        colour_sets = itertools.combinations(range(n_colours), self.max_bits)
        return [
            sum(
                1 << bit
                for bit in range(FINGERPRINT_BITS)
                if bit % n_colours not in omitted
            )
            for omitted in colour_sets
        ]

    def shared_cells(self) -> float:
        """Return the expected number of grids in which two random fingerprints share a cell."""
        count_probs = [
            math.comb(self.segment_bits, n) / 2**self.segment_bits
            for n in range(self.segment_bits + 1)
        ]

        def collision_probability(mask: int) -> float:
            bin_indices = [
                (mask % (1 << count)).bit_count() for count in range(len(count_probs))
            ]
            return float(np.square(np.bincount(bin_indices, count_probs)).sum())

        starts = range(0, FINGERPRINT_BITS, self.segment_bits)
        return sum(
            math.prod(collision_probability(mask >> start) for start in starts)
            for mask in self.walls()
        )

    def sized_for(self, n_fingerprints: int) -> "Grids":
        """Return grids with `spare_colours` increased while the comparisons saved outweigh the extra shuffled rows."""

        def estimate_cost(grids: Grids) -> float:
            return (
                len(grids.walls())
                + n_fingerprints / 2 * grids.shared_cells() / COMPARISONS_PER_ROW
            )

        finer_grids = replace(self, spare_colours=self.spare_colours + 1)
        return (
            finer_grids.sized_for(n_fingerprints)
            if estimate_cost(finer_grids) < estimate_cost(self)
            else self
        )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash fingerprint. A bit is set if it is set in the XXH64 of over half the word shingles.

    Only A-Z are lowercased, and words are split on ASCII whitespace. A text with fewer than `shingle_words` words
    is treated as a single shingle. Null texts and texts without words have a fingerprint of zero.
    """

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            yield pa.array(_fingerprints(texts, shingle_words))

    return fingerprints(text)


def _fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(pc.ascii_lower(texts.cast(pa.string())))
    text_bytes, word_starts = flatten_bytes(
        pc.binary_join_element_wise(words.flatten(), "", " ")
    )
    text_bytes, offsets = text_bytes.tobytes(), list_offsets(words)
    has_words = np.diff(word_starts[offsets]) > 1
    n_shingles = np.maximum(np.diff(offsets) - shingle_words + 1, 1) * has_words
    text_indices = np.repeat(np.arange(len(texts)), n_shingles)
    first_word = (
        np.arange(len(text_indices))
        + (offsets - lengths_to_offsets(n_shingles))[text_indices]
    )
    starts = word_starts[first_word]
    ends = (
        word_starts[np.minimum(first_word + shingle_words, offsets[text_indices + 1])]
        - 1
    )

    bit_counts = np.zeros((len(texts), FINGERPRINT_BITS), np.int64)
    for chunk_start in range(0, len(text_indices), SHINGLE_BATCH_SIZE):
        chunk = slice(chunk_start, chunk_start + SHINGLE_BATCH_SIZE)
        spans = zip(starts[chunk].tolist(), ends[chunk].tolist())
        hashes = np.array(
            [
                xxhash.xxh64_intdigest(text_bytes[start:end], HASH_SEED)
                for start, end in spans
            ],
            "<u8",
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
            -1, FINGERPRINT_BITS
        )
        unique_indices, run_starts = np.unique(text_indices[chunk], return_index=True)
        # Sum four 16-bit counters at a time as one uint64; a chunk is too small to overflow them.
        bit_counts[unique_indices] += np.add.reduceat(
            bits.astype(np.uint16).view(np.uint64), run_starts
        ).view(np.uint16)
    return np.packbits(2 * bit_counts > n_shingles[:, None], bitorder="little").view(
        "<i8"
    )


def find_near_duplicate_links(
    fingerprints: DataFrame, grids: Grids = Grids()
) -> DataFrame:
    """Return edges (node, other) with the same connected components as the graph of all near-duplicate pairs.

    `fingerprints` (node, fingerprint) must have distinct fingerprints. Tasks emit spanning forests rather than all
    pairs, so a large cluster of near-duplicates produces few edges.
    """
    points = fingerprints.select(
        "node", "fingerprint", grids.position(F.col("fingerprint")).alias("position")
    )
    entries = points.withColumn("cell", F.explode(grids.cells(F.col("position"))))
    n_blocks = F.ceil(F.count("*") / CELL_BLOCK.of(fingerprints.sparkSession)).alias(
        "n_blocks"
    )
    skewed_cells = materialize(
        entries.groupBy("cell").agg(n_blocks).filter(F.col("n_blocks") > 1)
    )

    entries = join_lookup(entries, skewed_cells, "cell", "left").fillna({"n_blocks": 1})
    block = F.pmod(F.xxhash64("fingerprint"), F.col("n_blocks"))
    entries = entries.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    tiles = entries.groupBy(
        "cell", F.least(block, "partner"), F.greatest(block, "partner")
    )
    tiles = tiles.agg(F.collect_list(F.struct(*points.columns)).alias("points")).filter(
        F.size("points") > 1
    )
    return tiles.select("points").mapInArrow(
        partial(_link_tiles, max_bits=grids.max_bits), LINK_SCHEMA
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_bits: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each tile, one index gap at a time across many tiles, and yield spanning forest edges."""
    for tiles in map(operator.itemgetter("points"), batches):
        for tile_slice in slices_by_weight(
            tiles.value_lengths().to_numpy(), POINT_BATCH_SIZE
        ):
            nodes, fingerprints, positions = (
                field.to_numpy() for field in tiles[tile_slice].flatten().flatten()
            )
            offsets = list_offsets(tiles[tile_slice])
            tile_end = np.repeat(offsets[1:], np.diff(offsets))
            node_ids, node_indices = np.unique(nodes, return_inverse=True)
            roots = np.arange(len(node_ids))
            active_indices = np.arange(len(nodes))
            for gap in range(1, np.diff(offsets).max()):
                active_indices = active_indices[
                    active_indices + gap < tile_end[active_indices]
                ]
                candidates = _filter_by_hamming_distance(
                    positions, active_indices, gap, max_bits
                )
                matches = _filter_by_hamming_distance(
                    fingerprints, candidates, gap, max_bits
                )
                union_sets(roots, node_indices[matches], node_indices[matches + gap])
            yield pa.record_batch(star_links(node_ids, roots))


def _filter_by_hamming_distance(
    values: np.ndarray, indices: np.ndarray, gap: int, max_bits: int
) -> np.ndarray:
    return indices[
        np.bitwise_count((values[indices] ^ values[indices + gap]).view(np.uint64))
        <= max_bits
    ]


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, grids: Grids = Grids()
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each row of `docs` (doc_id, text).

    Fingerprints within Hamming distance `grids.max_bits` are linked, and each connected component is identified by
    its lowest doc_id. Identical fingerprints, such as those of empty texts, are deduplicated before the search.
    Duplicate input rows are preserved. A row with a null doc_id takes the component of a row with the same
    fingerprint and a non-null id; if there is none, its component_id is null.
    """
    fingerprints = materialize(
        docs.select(
            as_long("doc_id"),
            simhash(as_text("text"), shingle_words).alias("fingerprint"),
        )
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("n")
        )
    )
    links = find_near_duplicate_links(nodes.dropna(), grids.sized_for(nodes.count()))
    labelled_nodes = join_lookup(nodes, find_components(links), "node", "left")
    duplicates = labelled_nodes.filter(
        (F.col("n") > 1) | F.col("component").isNotNull()
    )
    duplicates = duplicates.select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    grouped = join_lookup(fingerprints, materialize(duplicates), "fingerprint", "left")
    return grouped.select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, grids: Grids = Grids()
) -> DataFrame:
    """Keep the document with the lowest doc_id in each near-duplicate group, preserving all columns.

    Rows that share a doc_id are deduplicated. Rows with a null doc_id cannot be distinguished, so all are kept.
    """
    is_first = F.bool_or(F.col("doc_id") == F.col("component_id")).alias("is_first")
    id_stats = (
        simhash_groups(docs, shingle_words, grids)
        .groupBy("doc_id")
        .agg(is_first, F.count("*").alias("n"))
    )
    duplicate_ids = materialize(
        id_stats.filter(~F.col("is_first") | (F.col("n") > 1)).select(
            "doc_id", "is_first"
        )
    )
    rows = docs.select(as_long("doc_id"), row_struct())
    deduplicated = join_lookup(rows, duplicate_ids, "doc_id", "anti")
    repeated_canonical_ids = duplicate_ids.filter("is_first")
    if not repeated_canonical_ids.isEmpty():
        deduplicated = deduplicated.union(
            join_lookup(rows, repeated_canonical_ids, "doc_id", "semi").dropDuplicates(
                ["doc_id"]
            )
        )
    return deduplicated.select("row.*")

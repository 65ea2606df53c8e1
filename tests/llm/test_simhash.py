import itertools
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from reelmatch.llm import jobs
from reelmatch.llm.components import LINK_SCHEMA, find_components
from reelmatch.llm.simhash import (
    Grids,
    drop_near_duplicates,
    find_near_duplicate_links,
    simhash_groups,
)
from reelmatch.sources.literals import literal_frame
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, settings


def reference_simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_simhash_groups(fingerprints, max_bits=2):
    pairs = itertools.combinations(fingerprints, 2)
    return reference_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_bits
        ],
    )


def signed(value):
    return int.from_bytes(value.to_bytes(8), signed=True)


def test_job_matches_brute_force(spark, sample_data):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_table_rows(sample_data, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in reference_simhash_groups(fingerprints).items()
    ]
    assert_same_rows(jobs.simhash_duplicates(spark, sample_data), expected)


def test_edge_case_long_and_duplicate_texts_match_brute_force(spark, any_scale):
    original = generate_text(0, 800)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        generate_text(1, 70_000),
        *[original] * 200,
        *[f"{original} {n}" for n in range(30)],
    ]
    fingerprint_by_text = {text: reference_simhash(text) for text in set(texts)}
    fingerprints = {
        doc_id: fingerprint_by_text[text] for doc_id, text in enumerate(texts)
    }
    expected = [
        (doc_id, signed(fingerprints[doc_id]), group)
        for doc_id, group in reference_simhash_groups(fingerprints).items()
    ]
    assert_same_rows(
        simhash_groups(with_conflicting_columns(documents(spark, texts))), expected
    )


@pytest.mark.parametrize("grids", [Grids(), Grids(3, 8, 1), Grids(1, 32, 2)], ids=str)
def test_grids_find_all_near_duplicates_with_skewed_cells(spark, grids):
    rng, values = random.Random(2), set()
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            values.add(value)
    fingerprints = dict(enumerate(values | {1 << bit for bit in range(64)}))
    fingerprints_df = literal_frame(
        spark,
        list(enumerate(map(signed, fingerprints.values()))),
        "node long, fingerprint long",
    )
    with settings(spark, {"spark.reelmatch.cellBlock": 10}):
        components = dict(
            find_components(find_near_duplicate_links(fingerprints_df, grids)).collect()
        )
    assert {
        node: components.get(node, node) for node in fingerprints
    } == reference_simhash_groups(fingerprints, grids.max_bits)


def test_random_fingerprints_match_expected_cell_collision_rate(spark):
    grids, n = Grids(spare_colours=1), 20_000
    cells_df = spark.range(n).select(
        F.explode(grids.cells(grids.position(F.xxhash64("id")))).alias("cell")
    )
    (collisions,) = (
        cells_df.groupBy("cell")
        .count()
        .agg(F.sum(F.col("count") * (F.col("count") - 1)))
        .first()
    )
    assert collisions / (n * (n - 1)) == pytest.approx(grids.shared_cells(), rel=0.15)


def test_grid_resolution_scales_with_corpus_to_bound_cell_size():
    assert Grids().sized_for(0) == Grids().sized_for(10**7) == Grids()
    for n in (10**9, 10**11, 10**12):
        grids = Grids().sized_for(n)
        assert (
            len(grids.walls()) < 60
            and n * grids.shared_cells() / len(grids.walls()) < 100
        )


def test_link_count_is_linear_for_dense_near_duplicate_cluster(spark):
    fingerprints = [
        signed(1 << a | 1 << b) for a, b in itertools.combinations(range(64), 2)
    ]
    links_df = find_near_duplicate_links(
        literal_frame(
            spark, list(enumerate(fingerprints)), "node long, fingerprint long"
        )
    )
    assert len(fingerprints) - 1 <= links_df.count() <= 10 * len(fingerprints)


def test_finds_connected_components_of_long_chains_and_stars(spark, any_scale):
    chain = random.Random(3).sample(range(-(10**18), 10**18), 700)
    links = [
        *itertools.pairwise(chain),
        *[(5, leaf) for leaf in range(400)],
        (1000, 1001),
        (1001, 1000),
    ]
    expected = reference_connected_components(set(itertools.chain(*links)), links)
    assert_same_rows(
        find_components(literal_frame(spark, links, LINK_SCHEMA)), expected.items()
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(4, 50)
    rows = [
        (7, text, None, None),
        (3, f" {text}\n", "en", "a"),
        (5, None, "en", "a"),
        (6, " ", "en", "a"),
    ]
    rows += [(2, text, "en", "b")] * 3 + [(None, "unnamed", "en", "a")]
    docs_df = with_conflicting_columns(literal_frame(spark, rows, DOCUMENTS_SCHEMA))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df, docs_df.filter("doc_id IN (2, 5) OR doc_id IS NULL").distinct()
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0

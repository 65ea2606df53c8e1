import numpy as np
import pyarrow as pa
import pytest

from reelmatch.llm import jobs
from reelmatch.llm.embedding_dedup import (
    SearchConfig,
    Shard,
    _findings,
    tune_beam_width,
    embedding_groups,
)
from reelmatch.llm.kernels.hnsw import QUERY_BATCH_SIZE, Graph
from reelmatch.sources.literals import literal_frame
from tests.llm.support import (
    reference_connected_components,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def make_vectors_with_duplicates(n_base):
    """Generate random vectors, neighbors on both sides of the threshold, and clusters of near and exact duplicates."""
    rng = np.random.default_rng(0)
    base = rng.normal(size=(n_base, 32))
    neighbors = base[:300] + rng.normal(size=(300, 32)) * rng.uniform(
        0.2, 0.5, (300, 1)
    )
    cluster = base[-1] + rng.normal(size=(300, 32)) * 0.2
    return rng.permutation(
        np.vstack([base, 7 * neighbors, cluster, base[[0] * 200]])
    ).astype(np.float32)


def brute_force_dedup(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (vectors @ vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    groups = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (n, count, groups[n], groups[n] == n)
        for n, count in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    ]


@pytest.mark.parametrize("shard_rows", [20_000, 400])
def test_search_has_high_recall_and_no_false_positives(spark, shard_rows):
    rows = [
        (n, vector.tolist(), int(n % 10 == 0))
        for n, vector in enumerate(make_vectors_with_duplicates(1500))
    ]
    result = embedding_groups(
        literal_frame(spark, rows, EMBEDDINGS_SCHEMA),
        SearchConfig(shard_rows=shard_rows),
    )
    actual = np.array(sorted(result.collect()))
    expected = np.array(brute_force_dedup(rows))
    assert (actual[:, 1] <= expected[:, 1]).all() and actual[
        :, 1
    ].sum() >= 0.98 * expected[:, 1].sum()
    assert (expected[actual[:, 2], 2] == expected[:, 2]).all()
    assert (actual[:, 2:] == expected[:, 2:])[expected[:, 1] > 0].mean() >= 0.98


def test_beam_tuning_increases_width_when_recall_is_low():
    vectors = np.unique(make_vectors_with_duplicates(3000), axis=0)
    ids = np.random.default_rng(1).permutation(len(vectors))
    shard = Shard.index(
        pa.table(
            {"node": ids, "draw": ids, "copies": ids, "embedding": vectors.tolist()}
        )
    )
    beam = tune_beam_width(shard, shard.vectors, SearchConfig(first_beam=1))
    n_narrow, n_tuned, n_exact = (
        len(shard.matches(shard.vectors, width, 0.93)[0])
        for width in (1, beam, len(vectors))
    )
    assert 1 < beam <= 256 and n_narrow < n_tuned and n_tuned >= 0.98 * n_exact


def make_near_duplicate_cluster(size, members):
    """Return unit vectors that are orthogonal, except for `members`, which are near duplicates of each other."""
    vectors = np.eye(size)
    vectors[members, members[0]] += 5
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_link_is_counted_once_whether_found_from_one_or_both_endpoints():
    size = QUERY_BATCH_SIZE + 10
    group = [0, 1, size - 2, size - 1]
    vectors = make_near_duplicate_cluster(size, group)
    layer = np.full((size + 1, 2), -1, np.int32)
    # The last vector has no incoming edges, so its links are found only when it is the query.
    layer[0] = group[1:3]
    shard = Shard(
        np.arange(size), np.ones(size, np.int64), vectors, Graph(vectors, [layer])
    )
    result = _findings(shard, shard, SearchConfig(min_recall=0))
    assert result.to_pydict() == {"node": group, "other": [0] * 4, "n_links": [3] * 4}


def test_beam_tuning_excludes_self_matches_from_recall():
    class NearestOnlyUnder64(Shard):
        def matches(self, queries, beam, min_cosine):
            cosines = queries @ self.vectors.T
            return np.nonzero(
                (cosines >= min_cosine)
                & ((beam >= 64) | (cosines == cosines.max(1, keepdims=True)))
            )

    shard = NearestOnlyUnder64(
        np.arange(256),
        np.ones(256, np.int64),
        make_near_duplicate_cluster(256, [0, 1]),
        None,
    )
    assert tune_beam_width(shard, shard.vectors, SearchConfig()) == 64


def test_handles_edge_case_vectors(spark, any_scale):
    nan = float("nan")
    inf = float("inf")
    unit = [1.0, 0.0]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 0.0],
        [-inf, 0.0],
    ]
    rows = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, unit, None),
        (21, unit, None),
        (22, unit, 2),
        (23, [1.0, 0.0, 0.0], 1),
        (None, unit, 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (-5, [3e38, 0.0], 1),
        (2**62, [1e-44, 0.0], 1),
        *[(3, [0.94, 0.34], 1)] * 2,
        (4, [0.77, 0.64], 1),
    ]
    expected += [
        (-5, 3, -5, True),
        (2**62, 3, -5, False),
        *[(3, 4, -5, False)] * 2,
        (4, 2, -5, False),
    ]
    assert_same_rows(
        embedding_groups(
            with_conflicting_columns(literal_frame(spark, rows, EMBEDDINGS_SCHEMA))
        ),
        expected,
    )


def test_job_matches_brute_force(spark, sample_data):
    rows = [tuple(row.values()) for row in read_table_rows(sample_data, "embeddings")]
    assert_same_rows(
        jobs.embedding_duplicates(spark, sample_data), brute_force_dedup(rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(literal_frame(spark, [], EMBEDDINGS_SCHEMA)).count() == 0

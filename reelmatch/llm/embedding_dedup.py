"""Near-duplicate detection for embeddings, using one HNSW index per shard.

Exact duplicates are collapsed into one vector. Each label is partitioned into shards of bounded size, and each shard
is queried with its own vectors and those of the label's earlier shards, covering every pair. Within a shard, a link
found from either endpoint is counted once. Tasks return link counts and a spanning forest rather than all pairs.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmatch.llm.components import find_components
from reelmatch.llm.kernels.files import create, read_file
from reelmatch.llm.kernels.forest import union_sets
from reelmatch.llm.kernels.hnsw import QUERY_BATCH_SIZE, Graph
from reelmatch.llm.tables import as_long
from reelmatch.scaling.joins import join_lookup
from reelmatch.scaling.scratch import materialize, new_scratch_path

# Traverse the graph this far below the similarity threshold, since the path to a match can pass through near misses.
SEARCH_MARGIN = 0.05
PROBE_MARGIN = 1e-4
WIDEST_BEAM = 256
FINDINGS_SCHEMA = "node long, other long, n_links long"


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and recall settings for the search.

    Each task measures recall against an exact scan, using `audit_size` sampled queries and as many synthetic probes
    just within `min_cosine` of indexed vectors. It doubles the beam width until both samples reach `min_recall`.
    """

    min_cosine: float = 0.93
    min_recall: float = 0.99
    first_beam: int = 16
    audit_size: int = 256
    shard_rows: int = 20_000


@dataclass
class Shard:
    """An index of deduplicated, L2-normalized vectors, each with the lowest id and the count of its source rows."""

    nodes: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    graph: Graph

    @classmethod
    def index(cls, rows: pa.Table) -> "Shard":
        rows = rows.sort_by("draw")
        vectors = (
            rows["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(rows), -1)
            .astype(np.float64)
        )
        vectors = _l2_normalize(vectors / np.abs(vectors).max(axis=1, keepdims=True))
        return cls(
            rows["node"].to_numpy(),
            rows["copies"].to_numpy(),
            vectors,
            Graph.build(vectors),
        )

    def save(self, path: str) -> None:
        np.savez(
            buffer := io.BytesIO(),
            self.nodes,
            self.copies,
            self.vectors,
            *self.graph.layers,
        )
        with create(path) as stream:
            stream.write(buffer.getbuffer())

    @classmethod
    def load(cls, path: str) -> "Shard":
        nodes, copies, vectors, *layers = np.load(io.BytesIO(read_file(path))).values()
        return cls(nodes, copies, vectors, Graph(vectors, layers))

    def matches(
        self, queries: np.ndarray, beam_width: int, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query index, vector index) pairs found by graph search and verified in double precision.

        Above `WIDEST_BEAM`, fall back to an exact scan so that widening the beam always reaches full recall.
        """
        if beam_width > WIDEST_BEAM:
            return np.nonzero(queries @ self.vectors.T >= min_cosine)
        pairs = [np.zeros((2, 0), np.int64)]
        for query, candidates in self.graph.within(
            queries, beam_width, min_cosine - SEARCH_MARGIN
        ):
            verified = candidates[
                self.vectors[candidates] @ queries[query] >= min_cosine
            ]
            pairs.append(np.stack([np.full_like(verified, query), verified]))
        return tuple(np.hstack(pairs))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def tune_beam_width(shard: Shard, queries: np.ndarray, search: SearchConfig) -> int:
    """Double the beam width until both mean per-query and overall recall reach `min_recall` on the audit samples.

    When the queries are the shard's own vectors, self-matches are excluded.
    """
    rng = np.random.default_rng(0)
    anchors = shard.vectors[rng.permutation(len(shard.nodes))[: search.audit_size]]
    noise = rng.normal(size=anchors.shape)
    orthogonal = _l2_normalize(
        noise - (noise * anchors).sum(axis=1, keepdims=True) * anchors
    )
    probe_cosine = min(1.0, search.min_cosine + PROBE_MARGIN)
    probes = probe_cosine * anchors + np.sqrt(1 - probe_cosine**2) * orthogonal

    def count_matches(
        sample: np.ndarray, self_idx: np.ndarray | None, beam_width: int
    ) -> np.ndarray:
        query, match = shard.matches(sample, beam_width, search.min_cosine)
        return np.bincount(
            query if self_idx is None else query[match != self_idx[query]],
            minlength=len(sample),
        )

    def meets_min_recall(found: np.ndarray, exact: np.ndarray) -> bool:
        return (
            min(found.sum() / exact.sum(), np.mean(found[exact > 0] / exact[exact > 0]))
            >= search.min_recall
        )

    beam_width, sample_idx = (
        search.first_beam,
        rng.permutation(len(queries))[: search.audit_size],
    )
    for sample, self_idx in (
        (probes, None),
        (queries[sample_idx], sample_idx if queries is shard.vectors else None),
    ):
        exact = count_matches(sample, self_idx, WIDEST_BEAM + 1)
        while exact.any() and not meets_min_recall(
            count_matches(sample, self_idx, beam_width), exact
        ):
            beam_width *= 2
    return beam_width


def _deduplicate_links(
    matches: Iterator[tuple[np.ndarray, np.ndarray]], size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each undirected link within a shard once, dropping self-matches. Queries must be in ascending order.

    A bitmap tracks pairs found from the lower-indexed endpoint: 50 MB for 20,000 vectors, regardless of link count.
    """
    seen = np.zeros((size, size // 8 + 1), np.uint8)
    for query, match in matches:
        lower_idx, (byte, bit) = np.minimum(query, match), np.divmod(
            np.maximum(query, match), 8
        )
        is_forward = query < match
        mask = (1 << bit).astype(np.uint8)
        np.bitwise_or.at(
            seen, (lower_idx[is_forward], byte[is_forward]), mask[is_forward]
        )
        is_new = is_forward | ((query > match) & ((seen[lower_idx, byte] & mask) == 0))
        yield query[is_new], match[is_new]


def _findings(query_shard: Shard, shard: Shard, search: SearchConfig) -> pa.Table:
    """Search `shard` for each vector in `query_shard`. Return each linked node's union-find root and link count."""
    shards = [shard] if query_shard is shard else [query_shard, shard]
    nodes = np.concatenate([s.nodes for s in shards])
    copies = np.concatenate([s.copies for s in shards])
    roots = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    beam_width = tune_beam_width(shard, query_shard.vectors, search)

    def iter_matches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(query_shard.nodes), QUERY_BATCH_SIZE):
            query, match = shard.matches(
                query_shard.vectors[start : start + QUERY_BATCH_SIZE],
                beam_width,
                search.min_cosine,
            )
            yield query + start, match + len(nodes) - len(shard.nodes)

    for src, dst in (
        _deduplicate_links(iter_matches(), len(nodes))
        if query_shard is shard
        else iter_matches()
    ):
        np.add.at(n_links, src, copies[dst])
        np.add.at(n_links, dst, copies[src])
        union_sets(roots, src, dst)
    has_links = n_links > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "other": nodes[roots[has_links]],
            "n_links": n_links[has_links],
        }
    )


def _search_other_shards(
    batches: Iterator[pa.RecordBatch], folder: str, search: SearchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in batch.to_pylist():
            query_shard, shard = (
                Shard.load(f"{folder}/{pair['family']}-{pair[side]}.npz")
                for side in ("asking", "shard")
            )
            yield from _findings(query_shard, shard, search).to_batches()


def _search_all_shards(unique_vectors: DataFrame, search: SearchConfig) -> DataFrame:
    spark = unique_vectors.sparkSession
    folder = new_scratch_path(spark)
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = unique_vectors.groupBy("label", "width").agg(
        F.ceil(F.count("*") / search.shard_rows).alias("n_shards")
    )
    groups = materialize(groups.withColumn("family", F.monotonically_increasing_id()))

    def index_and_search(rows: pa.Table) -> pa.Table:
        shard = Shard.index(rows)
        if rows["n_shards"][0].as_py() > 1:
            shard.save(f"{folder}/{rows['family'][0]}-{rows['shard'][0]}.npz")
        return _findings(shard, shard, search)

    sharded = join_lookup(unique_vectors, groups, ["label", "width"]).withColumn(
        "draw", F.xxhash64("digest")
    )
    sharded = sharded.withColumn("shard", F.pmod("draw", "n_shards")).drop(
        "label", "width", "digest"
    )
    shards = sharded.repartition(n_tasks, "family", "shard").groupBy("family", "shard")
    intra_shard = materialize(shards.applyInArrow(index_and_search, FINDINGS_SCHEMA))

    multi_shard = groups.filter(F.col("n_shards") > 1)
    pairs = multi_shard.select(
        "family", F.explode(F.sequence(F.lit(1), F.col("n_shards") - 1)).alias("shard")
    )
    pairs = pairs.withColumn(
        "asking", F.explode(F.sequence(F.lit(0), F.col("shard") - 1))
    )
    search_pairs = partial(_search_other_shards, folder=folder, search=search)
    return intra_shard.union(
        materialize(
            pairs.repartition(n_tasks, *pairs.columns).mapInArrow(
                search_pairs, FINDINGS_SCHEMA
            )
        )
    )


def embedding_groups(
    vectors: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each (vec_id, embedding, label) row of `vectors`.

    Vectors with the same label and dimension are linked if their cosine similarity is at least `search.min_cosine`.
    There are no false positives, and recall audits bound the false negative rate. Each component is identified by
    its lowest id, which is the row marked as kept. A row has no links if its id, label or vector is null, or if the
    vector is zero or contains a null or non-finite value. Duplicate rows count as separate vectors.
    """
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    rows = vectors.select(
        as_long("vec_id"),
        "label",
        "embedding",
        F.coalesce(is_valid, F.lit(False)).alias("usable"),
    )
    digest = F.concat_ws(
        ":", *[F.xxhash64(F.lit(salt), "label", "embedding") for salt in (0, 1)]
    )
    # Invalid rows use their id as the digest to avoid skew from a hot join key.
    rows = rows.withColumn(
        "digest",
        F.when(F.col("usable"), digest).otherwise(F.col("vec_id").cast("string")),
    )

    unique_vectors = rows.filter("usable").groupBy(
        "digest", "label", "embedding", F.size("embedding").alias("width")
    )
    unique_vectors = materialize(
        unique_vectors.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    search_results = _search_all_shards(unique_vectors, search)

    link_counts = search_results.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_nodes = materialize(
        link_counts.join(find_components(search_results), "node", "left")
    )
    groups = join_lookup(unique_vectors, linked_nodes, "node", "left").select(
        "digest",
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    joined = join_lookup(
        rows.select("vec_id", "digest"),
        materialize(groups.filter("n_links > 0")),
        "digest",
        "left",
    )
    component = F.coalesce("component_id", "vec_id")
    n_links = F.coalesce("n_links", F.lit(0)).alias("n_links")
    is_canonical = component.eqNullSafe(F.col("vec_id")).alias("kept")
    return joined.select(
        "vec_id", n_links, component.alias("component_id"), is_canonical
    )

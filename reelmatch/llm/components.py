"""Connected components of a graph whose edges are duplicate pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmatch.llm.kernels.forest import union_sets
from reelmatch.scaling.joins import choose_join_strategy
from reelmatch.scaling.limits import MAX_ROWS_PER_TASK
from reelmatch.scaling.scratch import materialize

LINK_SCHEMA = "node long, other long"


def find_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node in the (node, other) edges. A component's id is its lowest node id.

    Each graph contraction step merges every node into the node with the lowest hash among itself and its neighbours,
    shrinking the graph by a roughly constant factor. Once the edges fit in one task, union-find labels the rest.
    """
    return _contract(edges.select("node", "other"), step=0)


def _contract(edges: DataFrame, step: int) -> DataFrame:
    edges = materialize(edges.filter(F.col("node") != F.col("other")))
    if edges.count() <= MAX_ROWS_PER_TASK.of(edges.sparkSession):
        return materialize(
            edges.coalesce(1).mapInArrow(
                _label_remaining_components, "node long, component long"
            )
        )

    endpoints = F.array("node", "other")
    candidates = edges.select(
        F.explode(endpoints).alias("end"), F.explode(endpoints).alias("option")
    )
    min_hash_node = F.min_by("option", F.xxhash64("option", F.lit(step))).alias(
        "merged"
    )
    merge_map = materialize(
        candidates.groupBy(F.col("end").alias("node")).agg(min_hash_node)
    )
    join = choose_join_strategy(merge_map)
    contracted = join(edges, merge_map, "node").select(
        F.col("other").alias("node"), F.col("merged").alias("first")
    )
    contracted = join(contracted, merge_map, "node")
    contracted = contracted.select(
        F.least("first", "merged"), F.greatest("first", "merged")
    ).toDF("node", "other")

    groups = _contract(contracted.distinct(), step + 1).toDF("merged", "group")
    members = join(merge_map, groups, "merged", "left").select(
        "node", F.coalesce("group", "merged").alias("group")
    )
    members = materialize(members)
    component_ids = members.groupBy("group").agg(F.min("node").alias("component"))
    return materialize(
        join(members, component_ids, "group").select("node", "component")
    )


def _label_remaining_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        ids, endpoints = np.unique(
            np.concatenate([column.to_numpy() for column in edges.columns]),
            return_inverse=True,
        )
        roots = np.arange(len(ids))
        union_sets(roots, *np.split(endpoints, 2))
        yield pa.record_batch({"node": ids, "component": ids[roots]})

"""Connected components and PageRank on the item similarity graph."""

import itertools
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmatch.operators.pairs import PAIR_KEY
from reelmatch.operators.similarity import neighbors
from reelmatch.scaling.joins import choose_join_strategy
from reelmatch.scaling.scratch import materialize

# Number of iterations chained into one query plan before the state is materialized.
STEPS_PER_PLAN = 6


def connected_components(similarity: DataFrame) -> DataFrame:
    """Return each item's component id (the lowest item id in the component), component size and degree.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node with the lowest
    hash among itself and its neighbours. The graph shrinks by a roughly constant factor per iteration, so even a
    very long chain needs only a logarithmic number of iterations.
    """
    edges = materialize(similarity.select(*PAIR_KEY))
    nodes = materialize(
        neighbors(edges).groupBy("item_id").agg(F.count("*").alias("degree"))
    )
    join = choose_join_strategy(nodes)
    assignments = nodes.withColumn("group", F.col("item_id"))
    for step in itertools.count(1):
        if edges.isEmpty():
            break
        candidates = neighbors(edges).select(
            "item_id", F.explode(F.array("item_id", "neighbor_id")).alias("option")
        )
        representative = F.min_by("option", F.xxhash64("option", F.lit(step))).alias(
            "merged"
        )
        merges = materialize(candidates.groupBy("item_id").agg(representative))
        for endpoint in PAIR_KEY:
            edges = join(edges, merges.toDF(endpoint, f"merged_{endpoint}"), endpoint)
        endpoints = [f"merged_{endpoint}" for endpoint in PAIR_KEY]
        contracted = edges.select(
            F.least(*endpoints).alias("item_a"), F.greatest(*endpoints).alias("item_b")
        )
        edges = materialize(
            contracted.filter(F.col("item_a") != F.col("item_b")).distinct()
        )
        joined = join(assignments, merges.toDF("group", "merged"), "group", "left")
        assignments = joined.select(
            "item_id", "degree", F.coalesce("merged", "group").alias("group")
        )
        if step % STEPS_PER_PLAN == 0:
            assignments = materialize(assignments)

    assignments = materialize(assignments)
    components = assignments.groupBy("group").agg(
        F.min("item_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return join(assignments, components, "group").select(
        "item_id", "component_id", "component_size", "degree"
    )


def pagerank(
    similarity: DataFrame,
    damping: float = 0.85,
    tolerance: float = 5e-4,
    max_steps: int = 300,
) -> DataFrame:
    """Compute PageRank weighted by cosine similarity. Each score has a relative error of at most `tolerance`.

    The graph is undirected, so Chebyshev acceleration applies and needs about a third as many steps as plain
    power iteration. A residual below `tolerance` times the teleport term at every node guarantees the error bound.
    """
    edges = neighbors(materialize(similarity.select(*PAIR_KEY, "cosine_score")))
    node_aggs = [F.count("*").alias("degree"), F.sum("cosine_score").alias("weight")]
    nodes = materialize(edges.groupBy("item_id").agg(*node_aggs))
    n_nodes = nodes.count()
    if not n_nodes:
        return nodes.withColumnRenamed("weight", "score")
    teleport = (1 - damping) / n_nodes
    state = nodes.select(
        "item_id",
        "weight",
        F.lit(1 / n_nodes).alias("score"),
        F.lit(0.0).alias("previous"),
    )
    join = choose_join_strategy(state)
    # Zero-weight self-loops carry each node's state forward, so an iteration reads the state only once.
    edges = edges.union(
        nodes.select("item_id", F.col("item_id").alias("neighbor_id"), F.lit(0.0))
    )
    is_self_loop = F.col("item_id") == F.col("neighbor_id")
    incoming_score = F.sum(F.col("score") * F.col("cosine_score") / F.col("weight"))
    state_aggs = [
        F.max(F.when(is_self_loop, F.col(name))).alias(name)
        for name in ("weight", "score", "previous")
    ]

    for step, relaxation in zip(range(1, max_steps + 1), _chebyshev_weights(damping)):
        messages = join(edges, state, "item_id").groupBy(
            F.col("neighbor_id").alias("node")
        )
        aggregated = messages.agg(
            (teleport + damping * incoming_score).alias("plain"), *state_aggs
        )
        aggregated = aggregated.withColumnRenamed("node", "item_id")
        if step % STEPS_PER_PLAN == 0:
            aggregated = materialize(aggregated)
            (residual,) = aggregated.agg(
                F.max(F.abs(F.col("plain") - F.col("score")))
            ).first()
            if residual <= tolerance * teleport:
                return nodes.join(aggregated, "item_id").select(
                    "item_id", "degree", F.col("plain").alias("score")
                )
        next_score = relaxation * F.col("plain") + (1 - relaxation) * F.col("previous")
        state = aggregated.select(
            "item_id",
            "weight",
            next_score.alias("score"),
            F.col("score").alias("previous"),
        )
    raise ArithmeticError(
        f"PageRank did not reach a tolerance of {tolerance} in {max_steps} steps"
    )


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    """Yield over-relaxation factors for an iteration with real eigenvalues of magnitude at most `spectral_radius`."""
    yield 1.0
    relaxation = 2.0
    while True:
        relaxation = 1 / (1 - spectral_radius**2 * relaxation / 4)
        yield relaxation

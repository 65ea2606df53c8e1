"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of shuffled documents, repeated `max_repeats` times. A document's virtual finish time is its
queue's cumulative word count, including that document, divided by the source's target. Sorting by finish time
interleaves the queues so that every contiguous range of the output has the target proportions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmatch.llm.tables import (
    as_long,
    as_text,
    decode_nulls_last_key,
    encode_nulls_last_key,
    row_struct,
)
from reelmatch.scaling.joins import join_lookup
from reelmatch.scaling.ordering import (
    running_count,
    running_sum,
    with_running_aggregates,
)
from reelmatch.scaling.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY = ["known_id", "digest"]


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    `weights` is either a mapping from source to weight (unlisted sources get 0) or a sequence assigned cyclically to
    the sources in code point order, nulls last. The word budget is `budget_share` times the corpus word count, and
    each document appears at most `max_repeats` times. A source's shortfall is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget_share: float = 1.0
    max_repeats: int = 1
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            min(weights, default=-1) < 0
            or self.budget_share < 0
            or self.max_repeats < 1
        ):
            raise ValueError(f"cannot mix by {self}")

    def weight(self, source: Column, source_rank: Column) -> Column:
        if isinstance(self.weights, Mapping):
            cases = [
                F.when(source.eqNullSafe(name), float(weight))
                for name, weight in self.weights.items()
            ]
            return F.coalesce(*cases, F.lit(0.0))
        return F.array(*[F.lit(float(weight)) for weight in self.weights])[
            (source_rank - 1) % len(self.weights)
        ]


def _document_key() -> list[Column]:
    """Return non-null key columns that are equal for rows with the same id, source and text."""
    digest = F.xxhash64(
        encode_nulls_last_key("doc_id"),
        encode_nulls_last_key("source"),
        as_text("text"),
    )
    return [
        F.coalesce(as_long("doc_id"), F.lit(0)).alias("known_id"),
        digest.alias("digest"),
    ]


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's `target` word count by water-filling.

    The level (words per unit of weight) increases until the sources with remaining capacity fill the budget.
    """
    capacity = F.col("source_size") * float(config.max_repeats)
    level, prev_n_exhausted = 0.0, None
    while True:
        exhausted = capacity <= level * F.col("weight")
        totals = [
            F.sum("source_size"),
            F.sum(F.when(exhausted, capacity)),
            F.sum(F.when(~exhausted, F.col("weight"))),
        ]
        count, n_words, allocated, active_weight = sources.agg(
            F.count_if(exhausted), *totals
        ).first()
        if count == prev_n_exhausted or not active_weight:
            return sources.withColumn(
                "target", F.least(capacity, level * F.col("weight"))
            )
        level = max(
            level, (config.budget_share * n_words - (allocated or 0)) / active_weight
        )
        prev_n_exhausted = count


def _build_sampling_queues(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per document and repeat, with its `position` in the mix and a `served` flag for sampled rows."""
    size = (
        F.regexp_count(as_text("text"), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    sizes = docs.select(
        *_document_key(), as_long("doc_id"), encode_nulls_last_key("source"), size
    )
    sizes = materialize(sizes.distinct())

    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = with_running_aggregates(
        sources,
        [],
        ["source"],
        number=running_count(),
        end=running_sum(F.col("source_size")),
    )
    weight = config.weight(decode_nulls_last_key(F.col("source")), F.col("number"))
    source_start = F.col("end") - F.col("source_size")
    sources = sources.select(
        "source",
        "source_size",
        weight.alias("weight"),
        source_start.alias("source_start"),
    )
    sources = _with_targets(materialize(sources), config)
    (budget,) = sources.agg(F.round(F.sum("target"))).first()

    # A single global running total is range-partitioned evenly, which avoids skew from large sources.
    sort_keys = ["source", F.xxhash64("known_id", F.lit(config.seed)), *DOCUMENT_KEY]
    queued = join_lookup(
        with_running_aggregates(sizes, [], sort_keys, end=running_sum(F.col("size"))),
        sources,
        "source",
    )
    queued = queued.withColumn(
        "repeat", F.explode(F.sequence(F.lit(0), F.lit(config.max_repeats - 1)))
    )
    cum_words = (
        F.col("repeat") * F.col("source_size") + F.col("end") - F.col("source_start")
    )
    queued = queued.withColumn(
        "finish", F.when(F.col("size") > 0, F.try_divide(cum_words, F.col("target")))
    )
    queued = queued.select(
        *DOCUMENT_KEY, "doc_id", "size", "source_size", "target", "repeat", "finish"
    )

    mix_order = [F.col("finish").asc_nulls_last(), *DOCUMENT_KEY, "repeat"]
    ordered = with_running_aggregates(
        queued,
        [],
        mix_order,
        position=running_count(),
        mixed=running_sum(F.col("size")),
    )
    return ordered.withColumn(
        "served", F.col("finish").isNotNull() & (F.col("mixed") <= (budget or 0))
    )


def mix_report(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Report sampling statistics for each document in `docs` (doc_id, source, text).

    Returns doc_id, its `size` in words, its source's `source_size` and `target`, the words `taken`, the number of
    `copies` and the `first_position` in the mix. Documents are never split, so the mix may fall short of its budget
    by less than one document. Null is treated as a regular source. Documents with no words are never sampled. Rows
    are deduplicated by id, source and text. The result is deterministic for the same rows and seed.
    """
    copies = F.count_if("served")
    first_position = F.min(F.when(F.col("served"), F.col("position")))
    documents = _build_sampling_queues(docs, config).groupBy(
        *DOCUMENT_KEY, "doc_id", "size", "source_size", "target"
    )
    metrics = [
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        first_position.alias("first_position"),
    ]
    return documents.agg(*metrics).drop(*DOCUMENT_KEY)


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampled rows of `docs` in mix order, with one row per copy reported by `mix_report`."""
    sampled = materialize(
        _build_sampling_queues(docs, config)
        .filter("served")
        .select(*DOCUMENT_KEY, "position")
    )
    joined = join_lookup(
        docs.select(*_document_key(), row_struct()), sampled, DOCUMENT_KEY
    )
    deduplicated = (
        joined.select("position", "row")
        .repartitionByRange("position")
        .dropDuplicates(["position"])
    )
    return deduplicated.sortWithinPartitions("position").select("row.*")

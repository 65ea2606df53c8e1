"""Toxicity scoring with a convolutional classifier, and filtering with thresholds calibrated per language."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmatch.llm.kernels.batches import text_slices
from reelmatch.llm.kernels.text_cnn import TextCnnConfig, TextCnn, featurize, train
from reelmatch.llm.tables import as_long, as_text, encode_nulls_last_key, row_struct
from reelmatch.scaling.joins import join_lookup
from reelmatch.scaling.scratch import materialize

DEFAULT_THRESHOLD = 0.3
THRESHOLD_STEPS = 50
MAX_TRAINING_TEXT_LENGTH = 1 << 20
# Languages with fewer labelled texts than this in either class use the default threshold.
MIN_CALIBRATION_TEXTS = 20


class ToxicityModel:
    """A trained classifier. Its size is bounded by the number of hash buckets, and is usually under a megabyte."""

    def __init__(self, spark: SparkSession, network: TextCnn):
        self._settings = network.settings
        self._parameters = spark.sparkContext.broadcast(
            (network.known, network.weights)
        )

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic, using the full text as the only input. Null is treated as empty."""
        settings = self._settings
        parameters = self._parameters

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            network = TextCnn(settings, *parameters.value)
            row_table = network.row_table()
            for texts in text_slices(batches):
                yield pa.array(network.score(texts, row_table))

        # Mark the UDF nondeterministic so Spark does not evaluate it once for a filter and again for the rows that pass.
        return toxicity.asNondeterministic()(text.cast("string"))


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one label per document, ignoring nulls. Conflicting labels resolve to toxic."""
    valid_labels = labels.select(
        as_long("doc_id"), F.col("toxic").cast("boolean").cast("int")
    ).dropna()
    return materialize(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 12_000,
    sample_bytes: int = 64 << 20,
    settings: TextCnnConfig = TextCnnConfig(),
) -> ToxicityModel:
    """Train a classifier on the `docs` (doc_id, text) that have `labels` (doc_id, toxic).

    A single task fits the network on untruncated texts sampled by doc_id hash. The sample is limited to
    `sample_rows` per class and `sample_bytes` in total, and excludes texts over 1 MiB. The output bias is then
    corrected to match the true class prior. Without labels, every text scores 0.1.
    """
    labelled_ids = join_lookup(
        docs.select(as_long("doc_id")).distinct(), _deduplicate_labels(labels), "doc_id"
    )
    labelled_ids = materialize(
        labelled_ids.withColumn("draw", F.xxhash64("doc_id", F.lit(settings.seed)))
    )
    sample = _training_sample(docs, labelled_ids, sample_rows, sample_bytes)
    fit_partition = partial(
        _fit,
        totals=dict(labelled_ids.groupBy("toxic").count().collect()),
        settings=settings,
    )
    fitted_params = [
        cloudpickle.loads(row.parameters)
        for row in sample.mapInArrow(fit_partition, "parameters binary").collect()
    ]
    network = (
        TextCnn(settings, *fitted_params[0])
        if fitted_params
        else train([], np.zeros(0, int), settings)
    )
    return ToxicityModel(docs.sparkSession, network)


def _training_sample(
    docs: DataFrame, labelled_ids: DataFrame, sample_rows: int, sample_bytes: int
) -> DataFrame:
    """Return (text, toxic) for the `labelled_ids` (doc_id, toxic, draw) with the lowest `draw`, in one sorted partition."""
    non_toxic, toxic = (
        labelled_ids.filter(F.col("toxic") == label).orderBy("draw").limit(sample_rows)
        for label in (0, 1)
    )
    texts = docs.select(as_long("doc_id"), as_text("text")).withColumn(
        "size", F.octet_length("text")
    )
    sample = texts.filter(F.col("size") <= MAX_TRAINING_TEXT_LENGTH).join(
        F.broadcast(non_toxic.union(toxic)), "doc_id"
    )
    sample = materialize(sample.dropDuplicates(["doc_id"]))
    cumulative_sizes = sample.select(
        "doc_id", F.sum("size").over(Window.orderBy("draw")).alias("so_far")
    )
    capped_sample = sample.join(
        F.broadcast(cumulative_sizes.filter(F.col("so_far") <= sample_bytes)), "doc_id"
    )
    return (
        capped_sample.repartition(1)
        .sortWithinPartitions("draw")
        .select("text", "toxic")
    )


def _fit(
    batches: Iterator[pa.RecordBatch], totals: dict[int, int], settings: TextCnnConfig
) -> Iterator[pa.RecordBatch]:
    features, labels = [], []
    for batch in batches:
        labels += batch["toxic"].to_pylist()
        for texts in text_slices([batch["text"]]):
            features += featurize(texts, settings.buckets).each()
    network = train(features, np.array(labels, int), settings)
    if 0 < sum(labels) < len(labels):
        network.weights["output_bias"] += math.log(
            totals[1] / labels.count(1) * labels.count(0) / totals[0]
        )
    yield pa.record_batch(
        {"parameters": [cloudpickle.dumps((network.known, network.weights))]}
    )


def calibrate_thresholds(scored: DataFrame) -> DataFrame:
    """Return the (lang, threshold) that maximizes F1 on all of `scored` (lang, toxic, score) for each language.

    Languages with too few labels are omitted. Scores are bucketed into `THRESHOLD_STEPS` bins, and ties go to the
    threshold closest to the default.
    """
    bin_index = F.least(
        F.floor(F.col("score") * THRESHOLD_STEPS), F.lit(THRESHOLD_STEPS - 1)
    ).alias("step")
    bins = scored.groupBy("lang", bin_index).agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("texts")
    )
    candidates = bins.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS - 1)))
    )
    true_positives, predicted_positives = (
        F.sum(F.col(name) * (F.col("step") >= F.col("cut")).cast("int"))
        for name in ("toxic", "texts")
    )
    f1 = F.try_divide(2 * true_positives, predicted_positives + F.sum("toxic")).alias(
        "f1"
    )
    minority_count = F.least(F.sum("toxic"), F.sum("texts") - F.sum("toxic")).alias(
        "rarer"
    )
    metrics = candidates.groupBy(
        "lang", (F.col("cut") / THRESHOLD_STEPS).alias("threshold")
    ).agg(f1, minority_count)
    sort_keys = [
        F.desc("f1"),
        F.abs(F.col("threshold") - DEFAULT_THRESHOLD),
        "threshold",
    ]
    ranked = metrics.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*sort_keys))
    )
    return ranked.filter(
        (F.col("rank") == 1) & (F.col("rarer") >= MIN_CALIBRATION_TEXTS)
    ).select("lang", "threshold")


class ToxicityFilter:
    """A filter with per-language thresholds, calibrated on all `docs` (doc_id, text, lang) that have `labels`.

    Once calibrated, it can be applied to any documents. A null `lang` is treated as a separate language.
    """

    def __init__(self, model: ToxicityModel, docs: DataFrame, labels: DataFrame):
        self._score = model.score(F.col("text")).alias("score")
        texts = docs.select(
            as_long("doc_id"), encode_nulls_last_key("lang"), as_text("text")
        )
        labelled = join_lookup(texts, _deduplicate_labels(labels), "doc_id")
        self._thresholds = materialize(
            calibrate_thresholds(labelled.select("lang", "toxic", self._score))
        )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, score, threshold, rejected) for each row, including duplicates."""
        classified = self._judged(docs, F.struct("doc_id").alias("row"))
        return classified.select("row.doc_id", "score", "threshold", "rejected")

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Drop the rows that `judge` rejects, preserving all columns."""
        return (
            self._judged(docs, row_struct()).filter(~F.col("rejected")).select("row.*")
        )

    def _judged(self, docs: DataFrame, passthrough: Column) -> DataFrame:
        texts = join_lookup(
            docs.select(encode_nulls_last_key("lang"), as_text("text"), passthrough),
            self._thresholds,
            "lang",
            "left",
        )
        threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD)).alias("threshold")
        return texts.select("row", self._score, threshold).withColumn(
            "rejected", F.col("score") >= F.col("threshold")
        )

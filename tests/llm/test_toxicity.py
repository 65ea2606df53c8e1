import zlib
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelmatch.llm import jobs
from reelmatch.llm.kernels import text_cnn
from reelmatch.llm.toxicity import ToxicityFilter, calibrate_thresholds, fit_toxicity
from reelmatch.sources.literals import literal_frame
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id long, toxic int"
FAST_SETTINGS = text_cnn.TextCnnConfig(buckets=1 << 18, steps=150)
# Words that start with "zorgl" are synthetic toxic words.
TEXTS = [
    f"{generate_text(n, 20)} {f'zorgl{n}' * (n % 5 == 0)} {generate_text(-n - 1000, 20)}"
    for n in range(300)
]
TOXICITY_LABELS = [(n, int(n % 5 == 0)) for n in range(300)]


@pytest.fixture(scope="module")
def labels(spark):
    return literal_frame(
        spark,
        [*TOXICITY_LABELS, *TOXICITY_LABELS[:10], (None, 1), (1, None), (10**6, 1)],
        LABELS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(spark, labels):
    return fit_toxicity(
        with_conflicting_columns(documents(spark, TEXTS)),
        labels,
        settings=FAST_SETTINGS,
    )


def score_texts(spark, model, texts):
    return [
        score
        for (score,) in documents(spark, texts)
        .select(model.score(F.col("text")))
        .collect()
    ]


def test_job_has_high_precision_and_recall_on_held_out_documents(spark, large_data):
    ground_truth = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(large_data, "labels")
    }
    rows = jobs.toxicity_scores(spark, large_data).collect()
    assert len(rows) == 10_000
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for column in ("predicted", "rejected"):
        eval_pairs = [
            (row[column], ground_truth[row.doc_id])
            for row in rows
            if row.held_out and row.doc_id in ground_truth
        ]
        y_pred, y_true = np.array(eval_pairs, bool).T
        assert y_true[y_pred].mean() >= 0.9 and y_pred[y_true].mean() >= 0.9


def test_training_excludes_held_out_labels(spark, sample_data):
    training_ids = {
        row.doc_id for row in jobs.read_training_labels(spark, sample_data).collect()
    }
    labelled_ids = {row["doc_id"] for row in read_table_rows(sample_data, "labels")}
    assert training_ids == {
        doc_id for doc_id in labelled_ids if zlib.crc32(str(doc_id).encode()) % 4 != 2
    }


def test_detects_unseen_toxic_variant_at_end_of_long_text(spark, model):
    long_text = " ".join(TEXTS[1:5] * 2000)
    clean_score, toxic_score = score_texts(
        spark, model, [long_text, f"{long_text} ZORGLISH, zorglers!"]
    )
    assert clean_score < 0.3 < toxic_score


def test_edge_case_texts_score_low_and_null_is_treated_as_empty(spark, model):
    scores = score_texts(spark, model, EDGE_CASE_TEXTS)
    assert scores[0] == scores[1] and all(0 <= score < 0.3 for score in scores)


def test_drops_only_toxic_rows(spark, model, labels, any_scale):
    edge_case_rows = [
        (None, TEXTS[0], None, None),
        (None, None, None, None),
        *[(1, TEXTS[1], "de", "web")] * 2,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, TEXTS).union(
            literal_frame(spark, edge_case_rows, DOCUMENTS_SCHEMA)
        )
    )
    filtered_df = ToxicityFilter(model, docs_df, labels).drop_toxic(docs_df)
    assert_same_rows(
        filtered_df, docs_df.filter("text IS NULL OR text NOT LIKE '%zorgl%'")
    )


def test_training_on_bounded_sample_is_independent_of_partitioning_and_duplicates(
    spark, labels
):
    docs_df = documents(spark, TEXTS)
    models = [
        fit_toxicity(df, labels, 50, 20_000, FAST_SETTINGS)
        for df in (docs_df, docs_df.union(docs_df).repartition(5))
    ]
    baseline_scores, repartitioned_scores = (
        score_texts(spark, model, TEXTS) for model in models
    )
    assert baseline_scores == repartitioned_scores and min(baseline_scores[::5]) > max(
        baseline_scores[1::5]
    )


def test_thresholds_are_calibrated_by_language(spark):
    scores_by_lang = {"en": (0.1, 0.9), "de": (0.55, 0.9), "fr": (0.01, 0.11)}
    rows = [
        (lang, toxic, score)
        for lang, scores in scores_by_lang.items()
        for toxic, score in enumerate(scores)
    ] * 30
    scored_df = literal_frame(
        spark,
        [*rows, ("es", 0, 0.8), ("es", 1, 0.9)],
        "lang string, toxic int, score double",
    )
    assert_same_rows(
        calibrate_thresholds(scored_df), [("en", 0.3), ("de", 0.56), ("fr", 0.1)]
    )


@pytest.mark.parametrize(
    "texts, marks", [([], TOXICITY_LABELS), (TEXTS, []), (TEXTS, TOXICITY_LABELS[1:5])]
)
def test_rejects_no_rows_without_toxic_examples(spark, texts, marks):
    docs_df = documents(spark, texts)
    labels = literal_frame(spark, marks, LABELS_SCHEMA)
    rows = (
        ToxicityFilter(
            fit_toxicity(docs_df, labels, settings=FAST_SETTINGS), docs_df, labels
        )
        .judge(docs_df)
        .collect()
    )
    assert len(rows) == len(texts) and not any(row.rejected for row in rows)


@pytest.fixture(scope="module")
def network():
    featurized_texts = text_cnn.featurize(pa.array(TEXTS), FAST_SETTINGS.buckets)
    return text_cnn.train(
        featurized_texts.each(), np.array(TOXICITY_LABELS)[:, 1], FAST_SETTINGS
    )


def test_scores_are_independent_of_batching_and_chunking(network):
    row_lookup = network.row_table()
    unbatched_scores = [
        network.score(pa.array([text]), row_lookup)[0] for text in TEXTS[:20]
    ]
    with patch.object(text_cnn, "WORDS_AT_ONCE", 7):
        np.testing.assert_allclose(
            network.score(pa.array(TEXTS[:20]), row_lookup), unbatched_scores, rtol=1e-4
        )


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.3, values.shape)
        for name, values in network.weights.items()
    }
    weights["embedding"][0] = 0
    weights["filters"] *= network.weights["filters"] != 0
    model = text_cnn.TextCnn(FAST_SETTINGS, network.known, weights)
    texts = pa.array(TEXTS[:10])
    y_true = np.array(TOXICITY_LABELS)[:10, 1]
    features, word_ids, offsets = text_cnn.featurize(texts, FAST_SETTINGS.buckets)

    def compute_loss():
        scores = model.score(texts, model.row_table())
        return -np.log(np.where(y_true, scores, 1 - scores)).mean()

    for name, gradient in model.gradients(
        model.row_table()[features[word_ids]], 0, offsets, y_true
    ).items():
        index = np.abs(gradient).argmax()
        baseline_loss = compute_loss()
        weights[name].flat[index] += 1e-3
        assert (compute_loss() - baseline_loss) / 1e-3 == pytest.approx(
            gradient.flat[index], rel=0.05
        )
        weights[name].flat[index] -= 1e-3

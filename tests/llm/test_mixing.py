from collections import Counter

import pytest

from reelmatch.llm import jobs
from reelmatch.llm.mixing import MixConfig, mix_documents, mix_report
from reelmatch.sources.literals import literal_frame
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_query_plan

# In code point order, the sources have weights 5, 2, 1, 5 and 2. Of the 9,000-word budget, the first and the last two
# are capped at 400, 1,000 and 600, leaving 7,000 to split 2:1. "a" then reaches its cap too, and "b" gets the rest.
SOURCE_WORDS = {"Z": 200, "a": 2000, "b": 3000, "é": 500, None: 300}
TARGETS = {"Z": 400, "a": 4000, "b": 3000, "é": 1000, None: 600}
ROWS = [
    (1000 * source_index + n, generate_text(n, 10), "en", source)
    for source_index, (source, n_words) in enumerate(SOURCE_WORDS.items())
    for n in range(n_words // 10)
]


def test_redistributes_budget_until_no_source_exceeds_capacity(spark, any_scale):
    source_by_doc_id = {doc_id: source for doc_id, _, _, source in ROWS}
    report_df = mix_report(
        literal_frame(spark, ROWS, DOCUMENTS_SCHEMA), jobs.MIX_CONFIG
    )
    assert "Python" not in get_query_plan(report_df)
    sampled_words = Counter()
    for row in report_df.collect():
        source = source_by_doc_id.pop(row.doc_id)
        assert (row.size, row.source_size, row.target) == (
            10,
            SOURCE_WORDS[source],
            pytest.approx(TARGETS[source]),
        )
        sampled_words[source] += row.taken
    assert sampled_words == TARGETS and not source_by_doc_id


def test_interleaves_sources_in_target_proportions(spark):
    docs_df = with_conflicting_columns(
        literal_frame(spark, ROWS + ROWS[:30], DOCUMENTS_SCHEMA)
    )
    mixed_df = mix_documents(docs_df, jobs.MIX_CONFIG)
    rows = mixed_df.collect()
    assert (
        mixed_df.columns == docs_df.columns
        and len(rows) == 900
        and set(rows) <= set(docs_df.collect())
    )
    for start in range(0, 900, 90):
        source_counts = Counter(row.source for row in rows[start : start + 90])
        assert all(
            abs(source_counts[source] - target / 100) <= 1
            for source, target in TARGETS.items()
        )
    assert mix_documents(docs_df.repartition(7), jobs.MIX_CONFIG).collect() == rows


def test_job_meets_each_target_within_one_document(spark, medium_data):
    docs = {row["doc_id"]: row for row in read_table_rows(medium_data, "documents")}
    rows = jobs.mix_sources(spark, medium_data).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(n, len(split_words(doc["text"]))) for n, doc in docs.items()],
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    sizes = [row.size for row in rows]
    assert -0.5 <= 1.5 * sum(sizes) - sum(row.taken for row in rows) < max(sizes)
    for source in {doc["source"] for doc in docs.values()}:
        source_rows = [row for row in rows if docs[row.doc_id]["source"] == source]
        assert abs(
            sum(row.taken for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in source_rows)


def test_named_weights_exclude_unlisted_sources(spark):
    mixed_df = mix_documents(
        literal_frame(spark, ROWS, DOCUMENTS_SCHEMA),
        MixConfig({"a": 3, None: 1}, budget_share=0.2),
    )
    assert_same_rows(mixed_df.groupBy("source").count(), [("a", 90), (None, 30)])


def test_counts_words_in_edge_case_texts_and_skips_empty_documents(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 200_000)]
    docs_df = documents(spark, texts).union(
        literal_frame(
            spark, [(None, "x", None, None), (50, "", "", "")], DOCUMENTS_SCHEMA
        )
    )
    sizes = [*enumerate(len(split_words(text)) for text in texts), (None, 1), (50, 0)]
    report_df = mix_report(
        docs_df, MixConfig([1], budget_share=3, max_repeats=2)
    ).select("doc_id", "size", "copies")
    assert_same_rows(
        report_df, [(doc_id, size, 2 * bool(size)) for doc_id, size in sizes]
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_documents(documents(spark, []), jobs.MIX_CONFIG).count() == 0


@pytest.mark.parametrize("arguments", [([],), ([-1],), ([1], -1), ([1], 1, 0)])
def test_rejects_invalid_mix_config(arguments):
    with pytest.raises(ValueError):
        MixConfig(*arguments)

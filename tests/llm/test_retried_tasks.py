"""Test that file-writing tasks are idempotent when Spark retries them after a simulated executor loss."""

import numpy as np
import pytest
from pyspark import TaskContext

from reelmatch.llm import embedding_dedup, jobs, token_files, warc
from reelmatch.llm.vocabularies import vocabulary_path
from reelmatch.sources.literals import literal_frame
from tests.llm.support import PAGES_SCHEMA, documents, generate_text
from tests.support import assert_same_rows, rows_of


@pytest.fixture
def lose_first_attempts(monkeypatch):
    """Return a helper that patches a task function to fail on its first attempt, after completing its work."""

    def fail_on_first_attempt():
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("planned loss")

    def patch_task(module, name, streams=True):
        task = getattr(module, name)

        def generator_wrapper(*args, **kwargs):
            yield from task(*args, **kwargs)
            fail_on_first_attempt()

        def function_wrapper(*args, **kwargs):
            result = task(*args, **kwargs)
            fail_on_first_attempt()
            return result

        monkeypatch.setattr(
            module, name, generator_wrapper if streams else function_wrapper
        )

    return patch_task


def test_retry_does_not_duplicate_archived_pages(spark, tmp_path, lose_first_attempts):
    rows = [
        (n, f"https://example.org/{n}", generate_text(n % 20, 50)) for n in range(60)
    ]
    pages_df = literal_frame(spark, rows, PAGES_SCHEMA).repartition(3)
    lose_first_attempts(warc, "_write_records")
    lose_first_attempts(warc, "_write_index")
    captures_df = warc.write_archive(pages_df, str(tmp_path)).fetch_pages(pages_df)
    expected = [(n, n % 20 if n >= 20 else None, html) for n, _, html in rows]
    assert_same_rows(
        captures_df.selectExpr("page_id", "refers_to", "string(payload)"), expected
    )
    assert len(list(tmp_path.glob("*.warc.gz"))) == 2 * 3


def test_retry_does_not_duplicate_documents_in_token_files(
    spark, tmp_path, lose_first_attempts
):
    docs_df = documents(spark, [generate_text(n, n) for n in range(40)])
    tokenizer_path = vocabulary_path(jobs.TOKENIZER_FILE)
    token_files.write_token_files(
        docs_df, f"{tmp_path}/calm", tokenizer_path, jobs.EOS_TOKEN_ID
    )
    lose_first_attempts(token_files, "_write_files")
    manifest_df = token_files.write_token_files(
        docs_df, f"{tmp_path}/retried", tokenizer_path, jobs.EOS_TOKEN_ID
    )
    assert_same_rows(
        *[
            token_files.read_token_files(spark, f"{tmp_path}/{run}")
            for run in ("retried", "calm")
        ]
    )
    assert len(list(tmp_path.glob("retried/*.bits"))) == 2 * manifest_df.count()


def test_retry_does_not_double_count_cross_shard_links(spark, lose_first_attempts):
    rng = np.random.default_rng(0)
    near_duplicates = (
        np.repeat(rng.normal(size=(60, 16)), 2, axis=0)
        + rng.normal(size=(120, 16)) / 100
    )
    rows = [(n, vector.tolist(), 1) for n, vector in enumerate(near_duplicates)]
    vectors_df = literal_frame(
        spark, rows, "vec_id long, embedding array<float>, label int"
    )
    lose_first_attempts(embedding_dedup, "_findings", streams=False)
    lose_first_attempts(embedding_dedup, "_search_other_shards")
    groups_df = embedding_dedup.embedding_groups(
        vectors_df, embedding_dedup.SearchConfig(shard_rows=50)
    )
    assert rows_of(groups_df) == [(n, 1, n - n % 2, n % 2 == 0) for n in range(120)]

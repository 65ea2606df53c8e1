from collections import Counter

import corpus_pipeline
from reelmatch.llm.cli import main
from reelmatch.scaling.scratch import materialize
from reelmatch.sources.literals import literal_frame
from reelmatch.sources.stored import read_stored_table
from tests.llm.support import DOCUMENTS_SCHEMA, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, settings


def write_corpus(spark, folder, doc_rows, label_rows):
    with_conflicting_columns(
        literal_frame(spark, doc_rows, DOCUMENTS_SCHEMA)
    ).write.parquet(f"{folder}/documents.parquet")
    literal_frame(spark, label_rows, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    # "zorgl" is a synthetic toxic word.
    toxic_ids = set(range(0, 400, 5))
    clean_ids = {n for n in range(400) if n % 5}
    rows = [
        (n, generate_text(n, 40) + " zorgl" * (n in toxic_ids), "en", f"source {n % 3}")
        for n in range(400)
    ]
    rows += [
        rows[1],
        (500, rows[2][1], None, None),
        (501, None, None, None),
        (502, "", "en", "source 0"),
    ]
    rows += [
        (503, generate_text(503, 5000), "en", None),
        (504, generate_text(503, 5000) + " more", "en", None),
    ]
    data_dir = write_corpus(
        spark, tmp_path, rows, [(n, int(n in toxic_ids)) for n in range(300)]
    )

    docs_df = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    id_counts_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.schema == source_df.schema
        docs_df = materialize(stage(spark, docs_df, data_dir))
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    non_toxic, deduplicated, mixed, encoded = id_counts_by_stage
    assert non_toxic == Counter([*clean_ids, 1, *range(500, 505)])
    assert deduplicated == Counter([*clean_ids, 501, 503])
    assert set(mixed) <= clean_ids | {503} and set(mixed.values()) == {1, 2}
    assert encoded == mixed
    assert_same_rows(corpus_pipeline.run(spark, data_dir), docs_df)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )


def test_cli_writes_job_output(spark, sample_data, tmp_path):
    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        main(["archive_pages", "--data", sample_data, "--output", str(tmp_path)])
    assert read_stored_table(spark, f"{tmp_path}/archive_pages").count() == 50 and list(
        tmp_path.glob("*.warc.gz")
    )

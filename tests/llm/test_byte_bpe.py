import base64
import hashlib
import random
from array import array
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from reelmatch.llm import jobs
from reelmatch.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, merge_piece
from reelmatch.llm.kernels import word_cache
from reelmatch.llm.vocabularies import vocabulary_path
from reelmatch.sources.literals import literal_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_query_plan


def build_reference_encoder(name):
    entries = map(str.split, Path(vocabulary_path(name)).read_text().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    ranks = {b"a": 0, b"b": 1, b"ab": 2, b"aa": 3, b"aaaa": 4}
    assert merge_piece(b"aaa", ranks) == [3, 0]
    assert merge_piece(b"aab", ranks) == [0, 2]
    assert merge_piece(b"aaaaaab", ranks) == [4, 0, 2]


@pytest.mark.parametrize("name", [jobs.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    rng = random.Random(0)
    alphabet = [*" \n" * 4, *"\t\r\x0b\x1c\x85\xa0     　​", *"ast'1.éàß日🙂", "ll"]
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 30))) for _ in range(3000)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(0, 500_000),
        generate_text(1, 10_000).replace(" ", ""),
    ]
    codec = ByteBpe(spark, vocabulary_path(name))
    reference_encode = build_reference_encoder(name)
    encoded = documents(spark, texts).select(
        "text", codec.encode(F.col("text")).alias("ids")
    )
    for row in (
        encoded.withColumn("decoded", codec.decode(F.col("ids"))).toArrow().to_pylist()
    ):
        assert (row["ids"], row["decoded"].decode()) == (
            reference_encode(row["text"] or ""),
            row["text"] or "",
        )


def test_unknown_ids_decode_to_null(spark):
    ids = literal_frame(
        spark,
        [([64, 65],), ([],), (None,), ([64, None],), ([-1],), ([64, 50256],)],
        "ids array<int>",
    )
    decoded = ids.select(
        ByteBpe(spark, vocabulary_path(jobs.RANK_FILE)).decode(F.col("ids"))
    )
    assert [value for (value,) in decoded.collect()] == [
        b"ab",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_job_digests_match_tiktoken_without_shuffle(spark, sample_data):
    encode = build_reference_encoder(jobs.RANK_FILE)
    expected = []
    for row in read_table_rows(sample_data, "documents"):
        ids = encode(row["text"])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), row["text"])
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    result = jobs.byte_bpe_round_trip(spark, sample_data)
    assert (
        "Exchange" not in get_query_plan(result)
        and get_query_plan(result).count("ArrowEvalPython") == 1
    )
    assert_same_rows(result, expected)


def test_encode_documents_preserves_duplicates_and_handles_empty_input(spark):
    docs = with_conflicting_columns(documents(spark, [None, "a"]))
    assert_same_rows(
        jobs.encode_documents(docs.union(docs)).select("doc_id", "ids"),
        [(0, []), (1, [64])] * 2,
    )
    assert jobs.encode_documents(documents(spark, [])).collect() == []


def test_word_cache_handles_hash_collisions_and_resets(monkeypatch):
    monkeypatch.setattr(word_cache, "SLOT_BITS", 4)
    monkeypatch.setattr(word_cache, "CAPACITY_BYTES", 5000)
    cache = word_cache.WordCache(
        lambda words: [array("i", list(word)).tobytes() for word in words]
    )
    for seed in range(10):
        texts = [
            generate_text(seed, 100).split(),
            [],
            ["", f"same start {seed} same end"],
        ]
        assert cache.encode(pa.array(texts)).to_pylist() == [
            list("".join(words).encode()) for words in texts
        ]

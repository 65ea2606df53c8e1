"""Read and write tokenized corpora as bit-packed files, using the minimum token id width for the vocabulary."""

import itertools
import os
from array import array
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelmatch.llm.kernels.batches import (
    unflatten_bytes,
    list_offsets,
    build_list_array,
    slices_by_weight,
    split_words,
    text_slices,
    to_list,
)
from reelmatch.llm.kernels.bit_packing import TokenFile, TokenFileWriter, id_bit_width
from reelmatch.llm.kernels.files import create, open_file, unique_name
from reelmatch.llm.kernels.word_cache import WordCache
from reelmatch.llm.tables import as_long, as_text
from reelmatch.llm.vocabularies import cache_per_worker
from reelmatch.scaling.limits import Limit
from reelmatch.scaling.ordering import running_sum, with_running_aggregates
from reelmatch.scaling.scratch import materialize
from reelmatch.sources.stored import read_stored_table, overwrite_table

# A task rolls over to a new file after writing this many tokens.
FILE_TOKENS = Limit("spark.reelmatch.fileTokens", 1 << 27)
IDS_AT_ONCE = 1 << 19
WORDS_AT_ONCE = 256
FILE_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)


class _Encoder:
    """Per-worker tokenizer with an optional word cache."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        # Each task has one core, so the library's own threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._encode_words) if by_word else None
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        for start in range(0, len(words), WORDS_AT_ONCE):
            for token_ids in self._encode_each(
                [
                    word.decode(errors="replace")
                    for word in words[start : start + WORDS_AT_ONCE]
                ]
            ):
                yield array("i", token_ids).tobytes()

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._cache:
            return self._cache.encode(split_words(texts))
        return pa.array(self._encode_each(to_list(texts)), pa.list_(pa.int32()))


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize `docs` (doc_id, text), append `end_id` to each, and write the token ids in ascending doc_id order.

    Returns the manifest: each file's name, first and last doc_id, document and token counts, and global token
    offset (`start`). The manifest is committed last and lists only files from successful tasks, so readers never
    see duplicates from task retries or output from a partial run.

    A null text is written as just `end_id`. Duplicate rows are preserved, and rows with a null doc_id sort first.
    `by_word` is many times faster, and produces the same token ids if the tokenizer discards whitespace.
    """
    spark = docs.sparkSession
    encoder = cache_per_worker(
        spark, tokenizer_file, partial(_Encoder, by_word=by_word)
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = (
        docs.select(as_long("doc_id"), as_text("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(
        _write_files,
        folder=folder,
        encoder=encoder,
        end_id=end_id,
        file_tokens=FILE_TOKENS.of(spark),
    )
    files = materialize(
        sorted_docs.mapInArrow(write_partition, FILE_SCHEMA).withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )
    file_offsets = with_running_aggregates(
        files, [], ["serial"], end=running_sum(F.col("n_tokens"))
    )
    manifest = file_offsets.withColumn("start", F.col("end") - F.col("n_tokens")).drop(
        "serial", "end"
    )
    return overwrite_table(manifest, f"{folder}/manifest")


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: _Encoder, end_id: int
) -> Iterator[tuple]:
    """Yield (doc_ids, token counts, flattened token ids) for each slice of documents."""
    for batch in batches:
        start_row = 0
        for encoded in map(encoder.encode, text_slices([batch["text"]])):
            offsets = list_offsets(encoded)
            token_ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], end_id)
            # Copy the doc_ids, because a slice would keep the batch and its texts in memory.
            yield batch["doc_id"].take(
                np.arange(start_row, start_row + len(encoded))
            ), np.diff(offsets) + 1, token_ids
            start_row += len(encoded)


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: Callable[[], _Encoder],
    end_id: int,
    file_tokens: int,
) -> Iterator[pa.RecordBatch]:
    slices = _tokenize_batches(batches, encoder(), end_id)
    for first_slice in slices:
        file_name = unique_name("tokens", ".bits")
        with create(f"{folder}/{file_name}") as stream:
            writer = TokenFileWriter(
                stream, id_bit_width(max(encoder().n_ids, end_id + 1))
            )
            for documents in itertools.chain([first_slice], slices):
                writer.append(*documents)
                if writer.n_tokens >= file_tokens:
                    break
            doc_ids = writer.finish()
        id_bounds = {"first_doc_id": doc_ids[:1], "last_doc_id": doc_ids[-1:]}
        yield pa.record_batch(
            {
                "file": [file_name],
                **id_bounds,
                "n_docs": [len(doc_ids)],
                "n_tokens": [writer.n_tokens],
            }
        )


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_range: tuple[int, int] | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read the documents in `folder` as (doc_id, start, n_tokens, ids), where `start` is the global token offset.

    `doc_range` filters to an inclusive range of doc_ids; only the blocks containing those documents are read.
    `ids` is an integer array, or with `as_bytes` a binary column of little-endian uint32 values.
    """
    files = read_stored_table(spark, f"{folder}/manifest")
    if doc_range:
        min_id, max_id = doc_range
        files = files.filter(
            (F.col("last_doc_id") >= min_id)
            & (F.coalesce("first_doc_id", F.lit(min_id)) <= max_id)
        )
    read_partition = partial(
        _read_files, folder=folder, doc_range=doc_range, as_bytes=as_bytes
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    return (
        files.select("file", "start")
        .repartitionByRange(max(1, files.count()), "start")
        .mapInArrow(read_partition, schema)
    )


def _read_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    doc_range: tuple[int, int] | None,
    as_bytes: bool,
) -> Iterator[pa.RecordBatch]:
    for entry in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/{entry['file']}") as stream:
            file = TokenFile(stream)
            doc_indices = np.arange(len(file.doc_ids))
            if doc_range:
                in_range = (file.doc_ids >= doc_range[0]) & (
                    file.doc_ids <= doc_range[1]
                )
                doc_indices = doc_indices[in_range & (doc_indices >= file.n_unnamed)]
            for doc_slice in slices_by_weight(
                np.diff(file.doc_starts)[doc_indices], IDS_AT_ONCE
            ):
                yield _read_documents(
                    file, doc_indices[doc_slice], entry["start"], as_bytes
                )


def _read_documents(
    file: TokenFile, doc_indices: np.ndarray, file_start: int, as_bytes: bool
) -> pa.RecordBatch:
    starts = file.doc_starts[doc_indices[0] : doc_indices[-1] + 2]
    token_ids = file.ids(starts[0], starts[-1])
    offsets = starts - starts[0]
    column = (
        unflatten_bytes(token_ids, offsets * token_ids.itemsize).cast(pa.binary())
        if as_bytes
        else build_list_array(token_ids.view("<i4"), offsets)
    )
    return pa.record_batch(
        {
            "doc_id": pa.array(
                file.doc_ids[doc_indices], mask=doc_indices < file.n_unnamed
            ),
            "start": file_start + starts[:-1],
            "n_tokens": np.diff(starts),
            "ids": column,
        }
    )

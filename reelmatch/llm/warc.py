"""Read and write WARC archives, with revisit records for duplicate payloads and a two-level lookup index."""

import itertools
from collections.abc import Iterator
from contextlib import closing
from datetime import UTC, datetime
from functools import lru_cache, partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmatch.llm.kernels.batches import SLICE_BYTES
from reelmatch.llm.kernels.capture_index import (
    CaptureIndex,
    capture_key,
    index_line,
    url_key,
    write_shard,
)
from reelmatch.llm.kernels.files import RangeReader, create, unique_name
from reelmatch.llm.kernels.warc_records import (
    Page,
    Record,
    decode_record,
    encode_record,
)
from reelmatch.llm.tables import as_long, as_text
from reelmatch.scaling.joins import join_lookup
from reelmatch.scaling.limits import Limit
from reelmatch.scaling.scratch import materialize
from reelmatch.sources.stored import read_stored_table, overwrite_table

# A task rolls over to a new WARC file after writing this many bytes.
ARCHIVE_BYTES = Limit("spark.reelmatch.archiveBytes", 1 << 30)
# Number of captures per compressed index block.
INDEX_BLOCK = Limit("spark.reelmatch.indexBlock", 256)
ROWS_AT_ONCE = 256
CACHED_ORIGINALS = 16

BLOCK_SCHEMA = "prefix string, shard string, offset long, length long"
CAPTURE_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> "Archive":
    """Write one WARC record for each row of `pages` (page_id, url, html), and index the records by URL.

    Payloads of at least `min_revisit_bytes` are deduplicated: the lowest page_id gets a response record and the others
    get revisit records. Duplicates are found by grouping digests rather than payloads. Null html is written as an
    empty payload, a null or empty URL is read back as null, and duplicate rows produce duplicate records. A row with
    a null page_id is never the target of a revisit.

    The shard manifest is committed last and references only files from successful tasks, so readers never see
    duplicates from task retries or output from a partial run.
    """
    spark = pages.sparkSession
    payload = as_text("html").cast("binary")
    rows = pages.select(as_long("page_id"), as_text("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))

    candidates = rows.filter(
        (F.octet_length("payload") >= min_revisit_bytes) & F.col("page_id").isNotNull()
    )
    digest_groups = candidates.groupBy("digest").agg(
        F.min(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")
    )
    records = join_lookup(
        rows,
        materialize(digest_groups.filter(F.col("n") > 1).drop("n")),
        "digest",
        "left",
    )

    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_records = partial(
        _write_records, folder=folder, date=date, file_bytes=ARCHIVE_BYTES.of(spark)
    )
    index_lines = materialize(records.mapInArrow(write_records, "line string"))

    write_index = partial(
        _write_index, folder=folder, block_lines=INDEX_BLOCK.of(spark)
    )
    sorted_lines = index_lines.repartitionByRange("line").sortWithinPartitions("line")
    overwrite_table(
        sorted_lines.mapInArrow(
            write_index, "first_key string, last_key string, name string"
        ),
        f"{folder}/shards",
    )
    return Archive(spark, folder)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield from batch.slice(start, ROWS_AT_ONCE).to_pylist()


def _write_records(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows = _rows(batches)
    for first_row in rows:
        file_name = unique_name("pages", ".warc.gz")
        index_lines = []
        with create(f"{folder}/{file_name}") as stream:
            for row in itertools.chain([first_row], rows):
                page, original = Page(row["page_id"], row["url"]), row["original"]
                refers_to = (
                    Page(**original)
                    if original and original["page_id"] != page.page_id
                    else None
                )
                gzip_member = encode_record(
                    Record(page, row["digest"], row["payload"], refers_to), date
                )
                index_lines.append(
                    index_line(page, file_name, stream.tell(), len(gzip_member))
                )
                stream.write(gzip_member)
                if stream.tell() >= file_bytes:
                    break
        yield pa.record_batch({"line": index_lines})


def _write_index(
    batches: Iterator[pa.RecordBatch], folder: str, block_lines: int
) -> Iterator[pa.RecordBatch]:
    lines = (row["line"] for row in _rows(batches))
    blocks = iter(lambda: list(itertools.islice(lines, block_lines)), [])
    if first_block := next(blocks, None):
        yield pa.RecordBatch.from_pylist(
            [write_shard(folder, itertools.chain([first_block], blocks))._asdict()]
        )


class Archive:
    """Reader for archives written by `write_archive`. Fetches captures using binary search and range reads.

    Every lookup returns (page_id, url, record_type, refers_to, payload), once for each distinct request that
    matches a record. Revisit records are returned with the payload of the response whose page_id is `refers_to`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        # Collects only one row per index-writing task. Block directories stay in the shard files.
        shards = sorted(
            map(tuple, read_stored_table(spark, f"{folder}/shards").collect())
        )
        self._shards = spark.sparkContext.broadcast(shards)

    def fetch_pages(self, pages: DataFrame) -> DataFrame:
        """Fetch the captures for the given (page_id, url) pairs."""

        @F.arrow_udf("string")
        def build_capture_keys(page_ids: pa.Array, urls: pa.Array) -> pa.Array:
            return pa.array(
                map(capture_key, map(Page, page_ids.to_pylist(), urls.to_pylist())),
                pa.string(),
            )

        return self.fetch_prefixes(
            pages.select(
                build_capture_keys(as_long("page_id"), as_text("url")).alias("prefix")
            )
        )

    def fetch_urls(self, urls: DataFrame) -> DataFrame:
        """Fetch all captures of each `url`, ignoring scheme and fragment."""

        @F.arrow_udf("string")
        def build_url_prefixes(values: pa.Array) -> pa.Array:
            return pa.array(
                [f"{url_key(url)} " for url in values.to_pylist()], pa.string()
            )

        return self.fetch_prefixes(
            urls.select(build_url_prefixes(as_text("url")).alias("prefix"))
        )

    def fetch_prefixes(self, prefixes: DataFrame) -> DataFrame:
        """Fetch captures by key `prefix`, e.g. `org,example)` for a host or `org,example,` for its subdomains.

        Requests are resolved to index blocks and repartitioned by block, so a large site is read by many tasks.
        """
        index_kwargs = {"folder": self._folder, "shards": self._shards}
        requests = materialize(prefixes.select("prefix").dropna().distinct())
        sorted_requests = requests.repartitionByRange("prefix").sortWithinPartitions(
            "prefix"
        )
        blocks = sorted_requests.mapInArrow(
            partial(_locate_blocks, **index_kwargs), BLOCK_SCHEMA
        )
        # Set the partition count explicitly to prevent AQE coalescing: the rows are small, but each triggers large reads.
        n_partitions = int(
            prefixes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partitioned_blocks = blocks.repartition(
            n_partitions, "shard", "offset"
        ).sortWithinPartitions("shard", "offset")
        return partitioned_blocks.mapInArrow(
            partial(_read_captures, **index_kwargs), CAPTURE_SCHEMA
        )


def _locate_blocks(
    batches: Iterator[pa.RecordBatch], folder: str, shards: Broadcast
) -> Iterator[pa.RecordBatch]:
    with closing(RangeReader(folder)) as reader:
        index = CaptureIndex(folder, shards.value, reader)
        matching_blocks = (
            {
                **row,
                "shard": block.shard,
                "offset": block.offset,
                "length": block.length,
            }
            for row in _rows(batches)
            for block in index.blocks(row["prefix"])
        )
        while rows := list(itertools.islice(matching_blocks, 16 * ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_pylist(rows)


def _read_captures(
    batches: Iterator[pa.RecordBatch], folder: str, shards: Broadcast
) -> Iterator[pa.RecordBatch]:
    with closing(RangeReader(folder)) as reader:
        index = CaptureIndex(folder, shards.value, reader)

        def read_records(
            prefix: str, shard: str, offset: int, length: int
        ) -> Iterator[Record]:
            return (
                decode_record(reader.read(**location))
                for location in index.locations(prefix, shard, offset, length)
            )

        @lru_cache(CACHED_ORIGINALS)
        def read_original_payload(original: Page, digest: str) -> bytes:
            key = capture_key(original)
            for block in index.blocks(key):
                for record in read_records(
                    key, block.shard, block.offset, block.length
                ):
                    if record.digest == digest and not record.original:
                        return record.payload
            raise LookupError(f"{folder} lacks the response of {original}")

        buffer, buffered_bytes = [], 0
        for record in itertools.chain.from_iterable(
            read_records(**row) for row in _rows(batches)
        ):
            if record.original:
                record = record._replace(
                    payload=read_original_payload(record.original, record.digest)
                )
            buffer.append(record)
            buffered_bytes += len(record.payload)
            if buffered_bytes >= SLICE_BYTES or len(buffer) >= ROWS_AT_ONCE:
                yield _records_to_batch(buffer)
                buffer, buffered_bytes = [], 0
        yield _records_to_batch(buffer)


def _records_to_batch(records: list[Record]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "page_id": pa.array(
                [record.page.page_id for record in records], pa.int64()
            ),
            "url": pa.array([record.page.url for record in records], pa.string()),
            "record_type": pa.array(
                ["revisit" if record.original else "response" for record in records],
                pa.string(),
            ),
            "refers_to": pa.array(
                [record.original and record.original.page_id for record in records],
                pa.int64(),
            ),
            "payload": pa.array([record.payload for record in records], pa.binary()),
        }
    )

"""Main text extraction for web pages, using a per-host suffix array to detect boilerplate.

Pages are tokenized into tags and words and concatenated per host. The suffix array finds long substrings that repeat
across distinct pages. Blocks covered by those substrings are removed, and unique runs are kept.
A host too large for one task gets one suffix array per shard, and Spark sums the counts by substring hash.

Repetition alone cannot detect reader comments or boilerplate on a single-page host, and it would wrongly remove an
article that was published twice. The page's markup is therefore used as well: see `BoilerplateRules`.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmatch.llm.kernels.batches import text_slices, to_list
from reelmatch.llm.kernels.html_blocks import ARTICLE, MAIN, PLAIN, Block, BlockParser
from reelmatch.llm.kernels.token_stream import TokenStream
from reelmatch.llm.tables import as_long, as_text
from reelmatch.llm.url_filter import url_host
from reelmatch.scaling.joins import choose_join_strategy
from reelmatch.scaling.scratch import materialize

SHARD_KEY = ["host", "shard"]
# A null substring represents the empty string, so its row holds the total page count.
COUNTS_SCHEMA = "host long, shard long, substring long, n_pages long"
TEXTS_SCHEMA = "page_id long, url string, text string"


@dataclass(frozen=True)
class BoilerplateRules:
    """Thresholds for classifying a block as boilerplate.

    A block is boilerplate if `min_cover` of its words are covered by substrings of `min_tokens` tags and words that
    occur on `min_pages` distinct pages of the host, regardless of host size. Matches that could be coincidental must
    also occur on `min_share` of the pages: runs of blocks with fewer than `min_words` words, and substrings that only
    extend into a block from outside. If removing repeats below that share would leave less than `min_unique` of a
    page's words, the page is treated as a duplicate article. Only repeats on `content_pages` pages are then removed,
    or none if that still leaves too little.

    Inside an element marked as content, quotations and duplicates must be preserved. There a repeat must occur on
    `content_pages` pages, and also on `content_share` of the host's pages unless it is standalone: outside any
    article, in a container of at least `min_tokens` words that holds nothing else. Nothing is removed from marked
    content if less than `min_unique` of the words would remain. Anything outside marked content, or in an element
    marked as navigation, advert, comment or similar, is dropped even if it is unique.

    All other runs are kept regardless of length, with one exception on pages without marked content: a container is
    dropped if all of its blocks repeat in `echo_containers` containers on the same page, as widgets and teasers do.
    This rule never removes the title, and is skipped if less than `min_unique` of the words would remain.

    Large hosts are hash-partitioned into shards of about `shard_pages` pages and at most about `shard_bytes` of HTML.
    Page counts are aggregated over the whole host, so these two settings do not affect the extracted text.
    """

    min_tokens: int = 6
    min_cover: float = 0.8
    min_pages: int = 2
    min_words: int = 3
    min_share: float = 0.05
    content_pages: int = 5
    content_share: float = 0.8
    min_unique: float = 0.2
    echo_containers: int = 3
    shard_pages: int = 400
    shard_bytes: int = 8 << 20


def _serialize_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Parse pages into one tab-separated line per block. This much smaller form is shuffled instead of the HTML."""
    for pages in text_slices(batches):
        parsed_pages = map(BlockParser().read, to_list(pages))
        yield pa.array(
            [
                "".join("%d\t%d\t%s\t%s\n" % block for block in page)
                for page in parsed_pages
            ],
            pa.string(),
        )


def _deserialize_blocks(lines: str) -> list[Block]:
    fields = (line.split("\t") for line in lines.split("\n")[:-1])
    return [
        Block(int(zone), int(container), tags, text)
        for zone, container, tags, text in fields
    ]


def _drop_redundant_containers(
    blocks: list[Block], rules: BoilerplateRules
) -> list[Block]:
    """Drop the blocks of unmarked containers that only duplicate text from other containers on the page."""
    containers = {}
    for block in blocks:
        containers.setdefault(block.container, []).append(block)
    if len(containers) < rules.echo_containers or blocks[0].zone >= MAIN:
        return blocks
    stream = TokenStream(list(containers.values()), rules.min_tokens)
    repeat_mask = (
        stream.copied_words(stream.counts() >= rules.echo_containers)
        >= rules.min_cover * stream.n_words
    )
    retained_ids = {
        block.container
        for block, is_repeat in zip(stream.blocks, repeat_mask)
        if not is_repeat or "<h1>" in block.tags
    }
    n_remaining = stream.n_words[
        [block.container in retained_ids for block in stream.blocks]
    ].sum()
    if n_remaining < rules.min_unique * stream.n_words.sum():
        return blocks
    return [block for block in blocks if block.container in retained_ids]


def _remove_boilerplate(
    pages: list[list[Block]], totals: pa.Table | None, rules: BoilerplateRules
) -> list[str]:
    """Return each distinct page's text without boilerplate. If `totals` is None, `pages` is the entire host."""
    if not any(pages):
        return [""] * len(pages)
    stream = TokenStream(pages, rules.min_tokens)
    blocks = stream.blocks
    page_idx = stream.page
    n_words = stream.n_words
    if totals is None:
        counts, n_pages = stream.counts(), len(pages)
    else:
        counts, n_pages = (
            stream.counts_from(totals["substring"], totals["n_pages"]),
            pc.max(totals["n_pages"]).as_py(),
        )

    zone = np.array([block.zone for block in blocks])
    best_zone = np.full(len(pages), PLAIN)
    np.maximum.at(best_zone, page_idx, zone)
    eligible = zone == best_zone[page_idx]
    in_content = zone >= MAIN

    def is_duplicated(min_pages: int) -> np.ndarray:
        return stream.copied_words(counts >= min_pages) >= rules.min_cover * n_words

    def is_frequent(min_pages: int, min_share: float) -> np.ndarray:
        return (
            stream.covered_words(counts >= max(min_pages, min_share * n_pages))
            >= rules.min_cover * n_words
        )

    def enforce_min_unique(drop_mask: np.ndarray, scope: np.ndarray) -> np.ndarray:
        n_remaining, n_total = (
            np.bincount(page_idx, n_words * mask)[page_idx]
            for mask in (scope & ~drop_mask, scope)
        )
        return drop_mask & (n_remaining >= rules.min_unique * n_total)

    drop_unmarked = is_frequent(rules.min_pages, rules.min_share)
    in_body = eligible & ~drop_unmarked
    for min_pages in (rules.min_pages, max(rules.min_pages, rules.content_pages)):
        repeated = eligible & is_duplicated(min_pages)
        run_id = np.cumsum(~repeated) + page_idx
        drop_unmarked |= enforce_min_unique(
            repeated
            & (np.bincount(run_id, n_words * repeated)[run_id] >= rules.min_words),
            in_body,
        )

    _, container_idx = np.unique(
        (page_idx << 32) + [block.container for block in blocks], return_inverse=True
    )
    rare = ~is_duplicated(rules.content_pages)
    n_rare, n_eligible = (
        np.bincount(container_idx, n_words * mask)[container_idx]
        for mask in (eligible & rare, eligible)
    )
    drop_content = (zone == MAIN) & (n_rare == 0) & (n_eligible >= rules.min_tokens)
    drop_content |= is_frequent(rules.content_pages, rules.content_share)

    retained = [[] for _ in pages]
    for i in np.flatnonzero(
        eligible
        & ~np.where(
            in_content, enforce_min_unique(drop_content, eligible), drop_unmarked
        )
    ):
        retained[page_idx[i]].append(blocks[i])
    return [
        "\n".join(block.text for block in _drop_redundant_containers(page, rules))
        for page in retained
    ]


def _extract_texts(
    rows: pa.Table, totals: pa.Table | None, rules: BoilerplateRules
) -> pa.Table:
    encoded = rows["blocks"].combine_chunks().dictionary_encode()
    texts = pa.array(
        _remove_boilerplate(
            list(map(_deserialize_blocks, to_list(encoded.dictionary))), totals, rules
        ),
        pa.string(),
    )
    return pa.table(
        {
            "page_id": rows["page_id"],
            "url": rows["url"],
            "text": texts.take(encoded.indices),
        }
    )


def _with_shard_key(shard: pa.Table, **columns: pa.Array | np.ndarray) -> pa.Table:
    """Build a table from `columns`, adding the shard key to every row."""
    n_rows = len(next(iter(columns.values())))
    return pa.table(
        {key: pa.repeat(shard[key][0], n_rows) for key in SHARD_KEY} | columns
    )


def _pages_by_digest(shard: pa.Table) -> dict[bytes, str]:
    return {
        xxhash.xxh128_digest(lines.encode()): lines
        for lines in to_list(shard["blocks"])
    }


def _page_digests(shard: pa.Table) -> pa.Table:
    return _with_shard_key(
        shard, digest=pa.array(list(_pages_by_digest(shard)), pa.binary())
    )


def _split_owned_and_duplicate_pages(
    shard: pa.Table, copies: pa.Table
) -> tuple[list[list[Block]], list[list[Block]]]:
    """Split a shard's distinct pages into those it counts and duplicates counted by another shard."""
    duplicate_digests = set(copies["digest"].to_pylist())
    owned = []
    duplicates = []
    for digest, lines in _pages_by_digest(shard).items():
        (duplicates if digest in duplicate_digests else owned).append(
            _deserialize_blocks(lines)
        )
    return owned, duplicates


def _count_substrings(
    pages: list[list[Block]], rules: BoilerplateRules
) -> tuple[np.ndarray, np.ndarray]:
    return (
        TokenStream(pages, rules.min_tokens).substrings()
        if any(pages)
        else tuple(np.zeros((2, 0), np.int64))
    )


def _build_counts_table(
    shard: pa.Table, hashes: np.ndarray, counts: np.ndarray, n_pages: int
) -> pa.Table:
    substrings = pa.concat_arrays([pa.array(hashes), pa.nulls(1, pa.int64())])
    return _with_shard_key(
        shard, substring=substrings, n_pages=np.append(counts, n_pages)
    )


def _find_candidate_substrings(
    shard: pa.Table, copies: pa.Table, rules: BoilerplateRules
) -> pa.Table:
    """Find the substrings that occur on at least `content_share / 2` of a shard's pages.

    If rarer substrings could also remove text from the shard, set `needs_all` instead.
    """
    owned, _ = _split_owned_and_duplicate_pages(shard, copies)
    needs_all = any(
        PLAIN <= max(block.zone for block in page) < ARTICLE for page in owned if page
    )
    hashes, counts = _count_substrings([] if needs_all else owned, rules)
    is_frequent = counts >= rules.content_share / 2 * len(owned)
    candidates = _build_counts_table(
        shard, hashes[is_frequent], counts[is_frequent], len(owned)
    )
    candidates = candidates.append_column(
        "n_shards", pa.repeat(shard["n_shards"][0], len(candidates))
    )
    return candidates.append_column("needs_all", pa.repeat(needs_all, len(candidates)))


def _compute_partial_counts(
    shard: pa.Table, orders: pa.Table, rules: BoilerplateRules
) -> pa.Table:
    """Compute a shard's partial page counts for the substrings its host needs.

    Duplicate pages emit zero counts, so that the shard still receives the totals for their substrings.
    """
    if not len(shard):
        return pa.table(
            {
                name: pa.array([], pa.int64())
                for name in (*SHARD_KEY, "substring", "n_pages")
            }
        )
    owned, duplicates = _split_owned_and_duplicate_pages(shard, orders)
    (hashes, counts), (duplicate_hashes, _) = _count_substrings(
        owned, rules
    ), _count_substrings(duplicates, rules)
    hashes = np.append(hashes, duplicate_hashes)
    counts = np.pad(counts, (0, len(duplicate_hashes)))
    if not pc.any(orders["needs_all"]).as_py():
        is_candidate = np.isin(hashes, pc.list_flatten(orders["candidates"]).to_numpy())
        hashes = hashes[is_candidate]
        counts = counts[is_candidate]
    return _build_counts_table(shard, hashes, counts, len(owned))


def _extract_from_shards(
    sharded_pages: DataFrame, rules: BoilerplateRules
) -> DataFrame:
    """Extract the text for hosts that span multiple shards. All passes reuse a single shuffle of the pages.

    Every substring is counted, even if it never repeats within a shard. Pruning only applies when all of a host's
    text is inside articles, where just the substrings on `content_share` of its pages matter. Shards in which such a
    substring has less than half that share account for less than half of the required pages, so the other shards are
    guaranteed to make it a candidate.
    """
    shards = sharded_pages.repartition(*SHARD_KEY).groupBy(*SHARD_KEY)

    def apply_per_shard(
        func: Callable[..., pa.Table], side_input: DataFrame, schema: str
    ) -> DataFrame:
        return shards.cogroup(side_input.groupBy(*SHARD_KEY)).applyInArrow(
            lambda rows, side_rows: func(rows, side_rows, rules), schema
        )

    digests = shards.applyInArrow(_page_digests, "host long, shard long, digest binary")
    digests = digests.withColumn(
        "first", F.min("shard").over(Window.partitionBy("host", "digest"))
    )
    duplicates = digests.filter(F.col("shard") > F.col("first")).drop("first")

    candidates = apply_per_shard(
        _find_candidate_substrings,
        duplicates,
        f"{COUNTS_SCHEMA}, n_shards long, needs_all boolean",
    )
    needs_all = F.max("needs_all").alias("needs_all")
    candidates = candidates.groupBy("host", "n_shards", "substring").agg(
        F.sum("n_pages").alias("n_pages"), needs_all
    )
    min_pages = F.floor(
        F.max("n_pages").over(Window.partitionBy("host"))
        * min(1.0, rules.content_share / 2)
    )
    hosts = (
        candidates.withColumn("least", min_pages)
        .filter(F.col("n_pages") >= F.col("least"))
        .groupBy("host", "n_shards")
    )
    hosts = hosts.agg(F.collect_list("substring").alias("candidates"), needs_all)
    count_requests = hosts.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1))
    ).drop("n_shards")

    counts = apply_per_shard(
        _compute_partial_counts,
        count_requests.unionByName(duplicates, allowMissingColumns=True),
        COUNTS_SCHEMA,
    )
    totals = counts.withColumn(
        "n_pages", F.sum("n_pages").over(Window.partitionBy("host", "substring"))
    )
    is_repeated = F.col("n_pages") >= min(rules.min_pages, rules.content_pages)
    return apply_per_shard(
        _extract_texts,
        totals.filter(is_repeated | F.col("substring").isNull()),
        TEXTS_SCHEMA,
    )


def extract_main_text(
    pages: DataFrame, rules: BoilerplateRules = BoilerplateRules()
) -> DataFrame:
    """Extract the main text of `pages` (page_id, url, html), returning (page_id, url, text) for each row.

    The text has one line per block, with character references decoded and whitespace within a block collapsed to one
    space. It is empty if the HTML is null or nothing remains. Pages without a host are grouped as one host. Pages
    with identical blocks, including duplicate rows, count as one page and get the same text.
    """
    rows = pages.select(
        as_long("page_id"), F.col("url").cast("string"), as_text("html")
    )
    rows = rows.withColumn("host", F.xxhash64(url_host(as_text("url"))))
    shards_needed = F.greatest(
        F.count("*") / rules.shard_pages,
        F.sum(F.octet_length("html")) / rules.shard_bytes,
    )
    large_hosts = materialize(
        rows.groupBy("host")
        .agg(F.ceil(shards_needed).alias("n_shards"))
        .filter(F.col("n_shards") > 1)
    )
    parsed_cols = [
        "page_id",
        "url",
        "host",
        F.arrow_udf(_serialize_blocks, "string")("html").alias("blocks"),
    ]
    shard = F.pmod(F.xxhash64("page_id", "url"), "n_shards").alias("shard")
    join = choose_join_strategy(large_hosts)

    small_hosts = (
        join(rows, large_hosts, "host", "anti").select(*parsed_cols).groupBy("host")
    )
    texts = small_hosts.applyInArrow(
        lambda host_rows: _extract_texts(host_rows, None, rules), TEXTS_SCHEMA
    )
    return texts.union(
        _extract_from_shards(
            join(rows, large_hosts, "host").select(*parsed_cols, shard, "n_shards"),
            rules,
        )
    )

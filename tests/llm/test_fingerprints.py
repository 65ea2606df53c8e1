import random

import xxhash
from pyspark.sql import functions as F

from reelmatch.llm import fingerprints
from reelmatch.llm.fingerprints import (
    compare_fingerprints,
    fingerprint,
    peel,
    sketch_from_text,
    sketch_to_text,
    subtract_sketches,
)
from reelmatch.sources.literals import literal_frame
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import get_query_plan


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def hash_paragraphs(text):
    paragraphs = {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}
    return {
        int.from_bytes(xxhash.xxh64_digest(line.encode(), 42), signed=True)
        for line in paragraphs
    }


def compare_text_pairs(spark, pairs):
    versions = literal_frame(spark, pairs, "old string, new string").repartition(2)
    return versions.withColumn(
        "change",
        compare_fingerprints(fingerprint(F.col("old")), fingerprint(F.col("new"))),
    )


def test_peeling_recovers_exact_paragraph_diff(spark):
    rng = random.Random(1)
    pairs = [
        [make_paragraphs(rng.sample(range(2 * n), rng.randint(0, n))) for _ in "ab"]
        for n in range(1, 150)
    ]
    pairs += [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS[:6]]
    for old, new, change in compare_text_pairs(spark, pairs).collect():
        old, new = hash_paragraphs(old), hash_paragraphs(new)
        assert (change.only_first, change.only_second) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert change.likeness == (len(old & new) / len(old | new) if old | new else 1)


def test_sketch_width_scales_with_diff_size_not_text_length(spark):
    long_text = make_paragraphs(range(30_000))
    pairs = [
        (long_text, make_paragraphs(range(2, 30_001))),
        (long_text, make_paragraphs(range(10_000, 40_000))),
    ]
    large_diff, small_diff = sorted(
        (row.change for row in compare_text_pairs(spark, pairs).collect()),
        key=lambda c: c.likeness,
    )
    assert (
        small_diff.width,
        len(small_diff.only_first),
        len(small_diff.only_second),
    ) == (fingerprints.INITIAL_WIDTH, 2, 1)
    assert large_diff.width > 5000 and large_diff.likeness == 0.5


def test_serialized_sketches_can_be_peeled_without_source_text(spark):
    pairs = [
        (make_paragraphs(range(500)), make_paragraphs(range(1, 500))),
        (make_paragraphs(range(500)), None),
    ]
    versions = literal_frame(spark, pairs, "old string, new string")
    serialized = versions.select(
        *[sketch_to_text(fingerprint(text)["sketch"]) for text in versions]
    ).toDF("old", "new")
    (small_diff,), (large_diff,) = serialized.select(
        peel(subtract_sketches(*map(sketch_from_text, serialized)))
    ).collect()
    assert small_diff.complete and set(small_diff.only_first) == hash_paragraphs(
        "paragraph 0"
    )
    assert not large_diff.complete


def test_fingerprints_depend_on_paragraph_set(spark):
    texts = [
        "a\nb",
        "b\r\n\n a\na",
        generate_text(1, 3000),
        generate_text(1, 3000) + "!",
        None,
        "",
        " \n",
    ]
    serialized = documents(spark, texts).select(
        sketch_to_text(fingerprint(F.col("text"))["sketch"])
    )
    sketches = [text for (text,) in serialized.collect()]
    assert (
        sketches[0] == sketches[1]
        and sketches[2] != sketches[3]
        and sketches[4:] == ["[]"] * 3
    )


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    assert compare_text_pairs(spark, []).count() == 0
    assert "Python" not in get_query_plan(compare_text_pairs(spark, [("a", "b")]))

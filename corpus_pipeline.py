"""Preprocess raw documents into training tokens: toxicity filtering, near-deduplication, source mixing, tokenization.

Each stage takes (spark, docs, sf_dir), where `docs` is the previous stage's output and `sf_dir` is the data directory.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmatch.llm import jobs, mixing, simhash
from reelmatch.llm.tables import read_corpus_table
from reelmatch.scaling.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents in `sf_dir` and keep rows below their language's threshold.

    Null text is scored as an empty string, and duplicate rows get the same result.
    """
    return jobs.train_toxicity_filter(spark, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, choosing the lowest doc_id. Documents without words form a single group."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row each time a document is sampled, in mixed order. Documents without words are excluded."""
    return mixing.mix_documents(docs, jobs.MIX_CONFIG)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute byte-level BPE `ids`, token count and digests per row, including duplicates. Treat null text as empty."""
    return jobs.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

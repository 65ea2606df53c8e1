"""Corpus jobs. Each job reads its tables from a data directory and runs one operator with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmatch.llm import mixing, simhash, token_files, toxicity, warc
from reelmatch.llm.byte_bpe import ByteBpe
from reelmatch.llm.embedding_dedup import embedding_groups
from reelmatch.llm.html_text import extract_main_text
from reelmatch.llm.tables import read_corpus_table
from reelmatch.llm.vocabularies import vocabulary_path
from reelmatch.sources.tables import resolve_output_folder

MIX_CONFIG = mixing.MixConfig(weights=(5, 2, 1), budget_share=1.5, max_repeats=2)
RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out to evaluate the toxicity model."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def train_toxicity_filter(
    spark: SparkSession, data_dir: str
) -> toxicity.ToxicityFilter:
    """Train and calibrate a toxicity filter on the labelled documents in `data_dir`, excluding the holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_training_labels(spark, data_dir)
    return toxicity.ToxicityFilter(toxicity.fit_toxicity(docs, labels), docs, labels)


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's byte-level BPE token ids, token count, and digests of the ids and the decoded bytes."""
    codec = ByteBpe(docs.sparkSession, vocabulary_path(RANK_FILE, tokenizer_dir))
    return docs.select("doc_id", codec.round_trip(F.col("text")).alias("coded")).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("coded.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        "coded.ids",
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by transitively linking SimHash fingerprints within Hamming distance 2."""
    groups = simhash.simhash_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to indexed WARC files in `output`, then fetch each one back and return its record metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    captures = warc.write_archive(
        pages, resolve_output_folder(spark, output, "archive_pages")
    ).fetch_pages(pages)
    return captures.select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix of 150% of the corpus's words, cycling source weights 5, 2, 1 and using documents at most twice."""
    return mixing.mix_report(
        read_corpus_table(spark, data_dir, "documents"), MIX_CONFIG
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a model trained on the labels that are not held out.

    `predicted` uses the default threshold, and `rejected` uses the threshold calibrated for the document's language.
    """
    scored_docs = train_toxicity_filter(spark, data_dir).judge(
        read_corpus_table(spark, data_dir, "documents")
    )
    predicted = (
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return scored_docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings of each label by transitively linking pairs with cosine similarity of at least 0.93."""
    return embedding_groups(read_corpus_table(spark, data_dir, "embeddings"))


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again, returning digests of both."""
    return encode_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def pack_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to bit-packed token files in `output`, and return each one's offset, length and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    folder = resolve_output_folder(spark, output, "pack_token_ids")
    token_files.write_token_files(
        docs,
        folder,
        vocabulary_path(TOKENIZER_FILE, tokenizer_dir),
        EOS_TOKEN_ID,
        by_word=True,
    )
    stored_docs = token_files.read_token_files(spark, folder, as_bytes=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )

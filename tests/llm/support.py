"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmatch.sources.literals import literal_frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
PAGES_SCHEMA = "page_id long, url string, html string"
SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wé ñi ßa".split()
# Column names that the operators use internally.
INTERNAL_COLUMNS = (
    "row digest size score threshold fingerprint node n host shard position target component_id _salt _range a.b"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "  padded\tand\r\nbroken   lines \n\n",
    "ÉCOLE İstanbul ΣΟΦΟΣ é ́ straße",
    "no break   em  \nspace　 \u0085 next\x1c \x00nul",
    "it's we'll they'RE 12,345.6 ½ <|endoftext|> x<|startoftext|>y",
    "日本語のテキスト 🙂👩‍👩‍👧 🙂",
    "a" * 5000,
]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ids from 0 and a fixed language and source."""
    return literal_frame(
        spark,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"own {name}") for name in INTERNAL_COLUMNS})


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}

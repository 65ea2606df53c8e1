"""Locate vocabulary files and broadcast them to executors."""

import os
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

from reelmatch import filesystem

Encoder = TypeVar("Encoder")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise FileNotFoundError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return f"{folder}/{name}"


def cache_per_worker(
    spark: SparkSession, path: str, build_encoder: Callable[[str], Encoder]
) -> Callable[[], Encoder]:
    """Return a getter for use in tasks that builds an encoder from the file's text once per Python worker.

    The file (a local path or URI) is read on the driver and broadcast; vocabularies are only a few megabytes
    regardless of corpus size. Workers retain broadcast values across tasks, so the encoder and its cache are reused.
    """
    uri = path if "://" in path else f"file://{os.path.abspath(path)}"
    broadcast_state = spark.sparkContext.broadcast(
        {"text": filesystem.read_text(spark, uri)}
    )

    def get_encoder() -> Encoder:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = build_encoder(state["text"])
        return state["encoder"]

    return get_encoder

"""Locate tokenizer files and broadcast them to executors."""

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def broadcast_vocabulary[T](
    spark: SparkSession, path: str, factory: Callable[[bytes], T]
) -> Callable[[], T]:
    """Broadcast a vocabulary file, whose size does not depend on the corpus.

    Returns a function that tasks call to get ``factory(content)``. Each Python worker builds the
    result once and caches it for later tasks. Executors do not need a local copy of the file.
    """
    broadcast = spark.sparkContext.broadcast({"content": Path(path).read_bytes()})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["content"])
        return cache["built"]

    return get_or_build

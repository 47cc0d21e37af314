"""Utilities for reading tokenizer files."""

from __future__ import annotations

import os

from pyspark import Broadcast
from pyspark.sql import SparkSession

from tillbook.sources import files


def broadcast_vocabulary(
    spark: SparkSession, path: str | None, default_name: str
) -> Broadcast[str]:
    """Broadcast a tokenizer file's contents so that executors don't need a local copy.

    ``path`` can be on any file system that Spark supports. If it is None, ``default_name`` is read from the local
    directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Give a tokenizer file's path, or set TOKENIZER_DIR to a folder with {default_name}."
            )
        path = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{default_name}"
    return spark.sparkContext.broadcast(files.read_text(spark, path))

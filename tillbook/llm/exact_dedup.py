"""Exact deduplication in three stages: compare text length, then a prefix hash, then a full content hash."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.corpus import (
    ascii_lower,
    bitmap_semi_join,
    salt,
    materialize,
    get_document_texts,
    without,
)
from tillbook.sources.scratch import discard


def find_exact_duplicates(documents: DataFrame, *, prefix_chars: int = 64) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing.

    Returns one row per ``doc_id`` with ``keep_id`` (the largest id in its group), ``group_size``, ``kept`` (whether
    the document is retained) and ``settled_by`` (the stage that resolved it: length, prefix or content).

    Documents found to be unique at one stage skip the later stages. The full text is normalised and hashed only for
    the remaining candidates, and is never shuffled. Null and empty texts form one group. Rows with the same id are
    treated as one document, and rows with a null id are dropped.
    """
    texts = get_document_texts(documents)
    prefix_hash = F.xxhash64(ascii_lower(F.substring("text", 1, prefix_chars)))
    signatures = materialize(
        texts.select(
            "doc_id",
            F.octet_length("text").alias("length"),
            prefix_hash.alias("prefix"),
        )
    )
    same_length = materialize(_filter_duplicate_keys(signatures, "length"))
    same_prefix = materialize(
        _filter_duplicate_keys(same_length, "length", "prefix").select("doc_id")
    )

    digest = F.unhex(F.sha2(ascii_lower(F.col("text")), 256)).alias("digest")
    digests = materialize(
        bitmap_semi_join(texts, same_prefix)
        .select("doc_id", digest)
        .join(same_prefix, "doc_id")
    )

    keep_id = F.coalesce("keep_id", "doc_id")
    stage = (
        F.when(F.col("keep_id").isNotNull(), "content")
        .when(F.col("shares_length"), "prefix")
        .otherwise("length")
    )
    decisions = materialize(
        signatures.join(
            same_length.select("doc_id", F.lit(True).alias("shares_length")),
            "doc_id",
            "left",
        )
        .join(_assign_duplicate_groups(digests), "doc_id", "left")
        .select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (keep_id == F.col("doc_id")).alias("kept"),
            stage.alias("settled_by"),
        )
    )
    discard(signatures, same_length, same_prefix, digests)
    return decisions


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` marks as kept, preserving all columns."""
    return without(documents, find_exact_duplicates(documents).where(~F.col("kept")))


def _filter_duplicate_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the rows with a duplicate key. Unique rows are anti-joined by id to avoid joining on a skewed key."""
    key_counts = df.groupBy(*key_cols).agg(
        F.max("doc_id").alias("doc_id"), F.count("*").alias("size")
    )
    return df.join(key_counts.where("size = 1"), "doc_id", "left_anti")


def _assign_duplicate_groups(digests: DataFrame) -> DataFrame:
    """Compute each document's ``keep_id`` and ``group_size``, using a salted aggregation to handle skew."""
    salted = digests.withColumn("salt", salt(digests, "doc_id"))
    partial_aggs = salted.groupBy("digest", "salt").agg(
        F.max("doc_id").alias("largest"), F.count("*").alias("size")
    )
    window = Window.partitionBy("digest")
    totals = partial_aggs.withColumns(
        {
            "keep_id": F.max("largest").over(window),
            "group_size": F.sum("size").over(window),
        }
    )
    return salted.join(totals, ["digest", "salt"]).select(
        "doc_id", "keep_id", "group_size"
    )

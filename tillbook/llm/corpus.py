"""DataFrame helpers shared by the corpus operators. All of them run in the JVM."""

from __future__ import annotations

import json
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import SKEW_JOIN_CONFIG, preferring
from tillbook.sources.scratch import stage

# Matches runs of ASCII digits, lower-case letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Number of 64-bit rows in the bitmap that pre-filters documents by id. This caps its broadcast size.
SIEVE_ROWS = 2**19

# Intermediate results are as large as the corpus, so compress them with zstd and clean up shuffle files eagerly.
_CHECKPOINT_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    **SKEW_JOIN_CONFIG,
}


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into the shared checkpoint directory, with skew join handling enabled."""
    with preferring(rows.sparkSession, _CHECKPOINT_CONF):
        return stage(rows)


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and deduplicate the rest, keeping the row with the greatest ``content_col``.

    Only the ids and the rows that a bitmap filter flags as possible duplicates are shuffled.
    """
    valid_df = rows.where(F.col(key).isNotNull())
    dup_ids = valid_df.select(key).groupBy(key).count().where("count > 1").select(key)
    if dup_ids.isEmpty():
        return valid_df
    dup_ids = materialize(dup_ids)
    sort_key = F.struct(F.col(content_col), F.to_json(F.struct("*"))).alias(
        "precedence"
    )
    candidates = _filter_by_bitmap(valid_df, dup_ids, "left_semi", key).select(
        key, F.struct("*").alias("row"), sort_key
    )
    deduped_df = materialize(
        candidates.groupBy(key)
        .agg(F.max_by("row", "precedence").alias("row"))
        .select("row.*")
    )
    return _filter_by_bitmap(valid_df, dup_ids, "left_anti", key).union(deduped_df)


def id_and_text() -> list[Column]:
    """Return the ``doc_id`` column cast to long and the ``text`` column with nulls replaced by empty strings."""
    return [F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")]


def get_document_texts(documents: DataFrame) -> DataFrame:
    """Return a unique ``doc_id`` and a non-null ``text`` for each document."""
    return deduplicate_by_id(documents.select(*id_and_text()))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def with_words(rows: DataFrame) -> DataFrame:
    """Replace the ``text`` column with an array of lower-cased ``words``, without punctuation."""
    words = F.regexp_extract_all(
        ascii_lower(F.coalesce("text", F.lit(""))), F.lit(WORD_PATTERN), 0
    )
    # Wrap the expression in a generator so the optimiser cannot inline it into later filters and lambdas.
    return rows.withColumn("words", F.explode_outer(F.array(words))).drop("text")


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping], columns: str
) -> DataFrame:
    """Build a small DataFrame from a literal in the plan. Unlike ``createDataFrame``, this needs no Python worker."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{columns}>>"))
    )


def salt(rows: DataFrame, *hash_cols: str) -> Column:
    """Return a salt that spreads the rows of a key over as many buckets as there are shuffle partitions."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.pmod(F.xxhash64(*hash_cols), F.lit(num_partitions))


def join_text(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``text`` onto ``df`` by ``doc_id``, using a bitmap pre-filter to avoid shuffling unneeded texts."""
    return df.join(bitmap_semi_join(texts, df), "doc_id")


def bitmap_semi_join(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the documents whose ``doc_id`` is in ``ids``, without shuffling them. May include false positives."""
    return _filter_by_bitmap(documents, ids, "left_semi")


def without(documents: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Deduplicate the documents and anti-join them with ``excluded_ids`` on ``doc_id``, keeping all columns."""
    documents = deduplicate_by_id(documents)
    excluded_ids = materialize(excluded_ids.select("doc_id"))
    candidates = _filter_by_bitmap(documents, excluded_ids, "left_semi")
    false_positives = candidates.join(
        excluded_ids, candidates["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
    return _filter_by_bitmap(documents, excluded_ids, "left_anti").union(
        false_positives
    )


def _filter_by_bitmap(
    documents: DataFrame, ids: DataFrame, how: str, key: str = "doc_id"
) -> DataFrame:
    """Semi- or anti-join the documents with a fixed-size broadcast bitmap that has one bit set per hashed id."""

    def get_bit_address(rows: DataFrame) -> tuple[Column, Column]:
        key_hash = F.xxhash64(rows[key].cast("long"))
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
        )
        return F.pmod(F.shiftright(key_hash, 6), F.lit(SIEVE_ROWS)), mask

    index, mask = get_bit_address(ids)
    bitmap = ids.groupBy(index.alias("row")).agg(F.bit_or(mask).alias("bits"))
    index, mask = get_bit_address(documents)
    return documents.join(
        F.broadcast(bitmap),
        (bitmap["row"] == index) & (bitmap["bits"].bitwiseAND(mask) != 0),
        how,
    )

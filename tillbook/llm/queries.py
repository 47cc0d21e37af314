"""Queries that run each corpus operator on a directory of tables and summarise the result in flat audit columns.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``. Digests are lower-case hexadecimal SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.corpus import ascii_lower, get_document_texts
from tillbook.llm.decontamination import find_contamination
from tillbook.llm.exact_dedup import find_exact_duplicates
from tillbook.llm.html_extraction import extract_main_text
from tillbook.llm.jaccard_join import find_near_duplicates
from tillbook.llm.language_model import fit_katz, score_corpus
from tillbook.llm.license_templates import FAMILY_PHRASES
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.packing import pack_documents
from tillbook.llm.secret_scan import RANDOM_KIND, SECRET_PATTERNS, scan_secrets
from tillbook.llm.substring_dedup import remove_repeats
from tillbook.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity
from tillbook.llm.word_ids import encode_corpus
from tillbook.sources.scratch import discard


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity classifier's training labels, holding out one of five folds for evaluation."""
    return read_table(spark, data_dir, "labels").where(_assign_fold(5) != 0)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the id retained for that group, and its normalised text digest."""
    documents = read_table(spark, data_dir, "documents")
    digests = get_document_texts(documents).select(
        "doc_id", F.sha2(ascii_lower(F.col("text")), 256).alias("text_sha256")
    )
    groups = find_exact_duplicates(documents).join(digests, "doc_id")
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256", "settled_by"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, default-threshold prediction, and rejection at its language threshold."""
    return classify_toxicity(
        read_table(spark, data_dir, "documents"), read_training_labels(spark, data_dir)
    ).select(
        "doc_id",
        (_assign_fold(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes and return per-document counts and a digest of the remaining bytes."""
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and best score. The base columns cover only the short family phrases."""
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(FAMILY_PHRASES)
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _array_size(base_matches).alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        _concat_sorted_distinct(base_matches["label"]).alias("base_labels"),
        _concat_sorted_distinct(F.col("matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matched item ids, sorted as strings."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(
            _concat_sorted_distinct(F.col("item_ids").cast("array<string>")), 256
        ).alias("items_sha256"),
        "contaminated",
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece with the CRC-32 of its token ids."""
    return list_pieces_with_checksums(
        pack_documents(read_table(spark, data_dir, "documents"))
    ).drop("ids")


def list_pieces_with_checksums(pieces: DataFrame) -> DataFrame:
    """Return packed pieces with a checksum that a data loader can use to verify their ``ids``."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under Katz and unigram models trained on six of seven folds."""
    is_held_out = _assign_fold(7) == 2
    corpus = encode_corpus(
        read_table(spark, data_dir, "documents"), training=~is_held_out
    )
    model = fit_katz(corpus)
    scores = score_corpus(model, corpus)
    discard(corpus.parts, *model.tables())
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.unigrams.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, counts by kind, and a digest of the known-pattern spans.

    Each span covers the full match, so an assignment starts at its keyword.
    """

    def to_sortable_label(span: Column, index: Column) -> Column:
        label = F.concat_ws(":", span["kind"], span["match_start"], span["end"])
        return F.struct(
            span["match_start"].alias("start"),
            index.alias("place"),
            label.alias("label"),
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_label))["label"], ","
        )

    def count_spans(kind: str) -> Column:
        return _array_size(F.filter("spans", lambda span: span["kind"] == kind)).alias(
            f"n_{kind}"
        )

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, SECRET_PATTERNS),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != RANDOM_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(RANDOM_KIND),
    )


def _assign_fold(num_folds: int) -> Column:
    """Assign a fold from the CRC-32 of ``doc_id``, so that other systems can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def _array_size(values: Column | str) -> Column:
    return F.size(values).cast("long")


def _concat_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")

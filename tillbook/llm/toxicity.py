"""Toxicity scoring with a convolutional classifier and per-language thresholds."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    lengths_to_bounds,
    from_byte_buffer,
    split_batches,
    to_byte_buffer,
    split_words,
)
from tillbook.llm.convolution import ConvolutionalClassifier, TrainingConfig
from tillbook.llm.corpus import (
    id_and_text,
    deduplicate_by_id,
    materialize,
    get_document_texts,
    without,
)
from tillbook.sources.scratch import discard
from tillbook.sources.shipping import ship_package

DEFAULT_THRESHOLD = 0.5

# Candidate thresholds are multiples of 1 / SCORE_STEPS.
SCORE_STEPS = 100

_CHUNK_BYTES = 2_000_000
_PUNCTUATION_AS_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 12_000,
    max_bytes: int = 36_000_000,
    training: TrainingConfig = TrainingConfig(),
) -> ConvolutionalClassifier:
    """Train a classifier on the documents that have ``labels`` (doc_id, toxic).

    Training uses a deterministic random sample of at most ``max_examples`` untruncated texts totalling at most
    ``max_bytes``. A third of each limit is reserved for toxic examples. The limits bound memory use and model size.

    Null labels are ignored, and a document with multiple labels is toxic if any of them is true. With no labels, the
    classifier gives every text the same low score.
    """
    ship_package(documents.sparkSession)
    texts = get_document_texts(documents)
    labelled_sizes = materialize(
        texts.select("doc_id", F.octet_length("text").alias("bytes")).join(
            _deduplicate_labels(labels), "doc_id"
        )
    )
    toxic_sample = _sample_within_limits(
        labelled_sizes.where("toxic"), max_examples // 3, max_bytes // 3
    )
    non_toxic_sample = _sample_within_limits(
        labelled_sizes.where("NOT toxic"), max_examples * 2 // 3, max_bytes * 2 // 3
    )

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _CHUNK_BYTES):
            buckets, word_counts = _hash_words_to_buckets(batch["text"])
            hashed_words = from_byte_buffer(
                buckets.view(np.uint8),
                lengths_to_bounds(word_counts) * buckets.itemsize,
            )
            yield batch.select(["doc_id", "toxic"]).append_column("words", hashed_words)

    sampled_texts = texts.join(
        F.broadcast(toxic_sample.union(non_toxic_sample)), "doc_id"
    )
    examples = (
        sampled_texts.mapInArrow(hash_words, "doc_id long, toxic boolean, words binary")
        .toArrow()
        .sort_by("doc_id")
    )
    discard(labelled_sizes)
    hashed_words = [
        np.frombuffer(value.as_buffer(), np.uint32) for value in examples["words"]
    ]
    return ConvolutionalClassifier.fit(
        hashed_words, examples["toxic"].to_numpy().astype(bool), training
    )


def score_toxicity(
    documents: DataFrame, classifier: ConvolutionalClassifier
) -> DataFrame:
    """Return each document's ``doc_id``, ``lang`` and a ``score`` from 0 to 1 that depends only on its full text.

    Null text is scored as an empty string. Rows are deduplicated by id, and rows with a null id are dropped.
    If the input has no ``lang`` column, ``lang`` is null in the output.
    """
    ship_package(documents.sparkSession)
    broadcast_classifier = documents.sparkSession.sparkContext.broadcast(classifier)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _CHUNK_BYTES):
            scores = broadcast_classifier.value.predict(
                *_hash_words_to_buckets(batch["text"])
            )
            yield batch.select(["doc_id", "lang"]).append_column(
                "score", pa.array(scores)
            )

    language = (
        F.col("lang") if "lang" in map(str.lower, documents.columns) else F.lit(None)
    )
    deduplicated = deduplicate_by_id(
        documents.select(*id_and_text(), language.cast("string").alias("lang"))
    )
    return deduplicated.mapInArrow(
        score_batches, "doc_id long, lang string, score double"
    )


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, *, penalty_weight: float = 8.0
) -> DataFrame:
    """Return the ``threshold`` per labelled ``lang`` that minimises errors over all its labelled documents.

    A threshold at distance d from the default must remove more than ``penalty_weight`` * d errors, so languages with
    few labels stay close to the default. A null language is treated as a separate group.
    """
    score_bin = F.least(
        F.floor(F.col("score") * SCORE_STEPS), F.lit(SCORE_STEPS - 1)
    ).alias("step")
    histogram = (
        scores.join(_deduplicate_labels(labels), "doc_id")
        .groupBy("lang", "toxic", score_bin)
        .count()
    )
    error_count = F.when(
        (F.col("step") >= F.col("cut")) != F.col("toxic"), F.col("count")
    ).otherwise(0)
    threshold = F.col("cut") / SCORE_STEPS
    distance = F.abs(threshold - DEFAULT_THRESHOLD)
    return (
        histogram.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.lit(SCORE_STEPS - 1)))
        )
        .groupBy("lang", "cut")
        .agg(F.sum(error_count).alias("errors"))
        .groupBy("lang")
        .agg(
            F.min_by(
                threshold,
                F.struct(F.col("errors") + penalty_weight * distance, distance, "cut"),
            ).alias("threshold")
        )
    )


def classify_toxicity(
    documents: DataFrame, labels: DataFrame, **training_options
) -> DataFrame:
    """Train on the labelled documents, score every document, and apply the per-language thresholds.

    Returns ``doc_id``, ``lang``, ``score``, ``threshold`` and ``rejected``. Languages without labels use the
    default threshold. ``training_options`` are passed to ``train_toxicity``. See that function and
    ``score_toxicity`` for how nulls and duplicates are handled.
    """
    scores = materialize(
        score_toxicity(documents, train_toxicity(documents, labels, **training_options))
    )
    thresholds = materialize(calibrate_thresholds(scores, labels))
    return (
        scores.join(thresholds, scores["lang"].eqNullSafe(thresholds["lang"]), "left")
        .select(
            scores["*"],
            F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD)).alias("threshold"),
        )
        .withColumn("rejected", F.col("score") >= F.col("threshold"))
    )


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the documents rejected by ``classify_toxicity``, preserving all input columns."""
    return without(documents, classify_toxicity(documents, labels).where("rejected"))


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    return valid_labels.groupBy("doc_id").agg(F.bool_or("toxic").alias("toxic"))


def _sample_within_limits(
    labelled_sizes: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Sample rows in deterministic hash order, up to the row and byte limits."""
    sort_keys = [F.xxhash64("doc_id"), F.col("doc_id")]
    candidates = (
        labelled_sizes.where(F.col("bytes") <= max_bytes)
        .orderBy(*sort_keys)
        .limit(max_examples)
    )
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy("toxic").orderBy(*sort_keys)
    )
    return (
        candidates.withColumn("so_far", cumulative_bytes)
        .where(F.col("so_far") <= max_bytes)
        .select("doc_id", "toxic")
    )


def _hash_words_to_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's 32-bit hash bucket, ignoring case and punctuation, and the word count of each text."""
    data, offsets = to_byte_buffer(texts)
    normalised = np.frombuffer(
        data.tobytes().translate(_PUNCTUATION_AS_SPACE), np.uint8
    )
    words = split_words(from_byte_buffer(normalised, offsets).view(pa.string()))
    lowercased = words._replace(vocabulary=pc.utf8_lower(words.vocabulary))
    return lowercased.hashes().astype(np.uint32)[words.codes], words.counts

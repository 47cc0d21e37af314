"""Build word shingle sets and prefix-filter signatures for set similarity joins."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    lengths_to_bounds,
    split_batches,
    rolling_hash,
    run_start_mask,
    split_words,
)
from tillbook.llm.corpus import materialize
from tillbook.llm.parcels import MESSAGE_SCHEMA, ShardMessages, KeyGroups
from tillbook.sources.scratch import discard

# Target partition size: roughly how many bytes of text a task holds in memory at once.
PART_BYTES = 6_000_000

# Number of shingle hash bits used to count document frequencies. A collision only inflates both shingles' counts.
TOKEN_BITS = 49

_SIGNATURE_SCHEMA = (
    "doc_id long, size long, digest binary, prefix array<long>, indexed long"
)
_CHUNK_BYTES = 1_000_000


def shingle_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than ``width`` is treated as a single shingle.
    """
    for chunk in split_batches(batches, _CHUNK_BYTES):
        words = split_words(pc.ascii_lower(chunk["text"]))
        word_hashes = words.hashes()[words.codes]
        shingles = rolling_hash(word_hashes, width)
        for start, end in pairwise(lengths_to_bounds(words.counts).tolist()):
            if end - start < width:
                yield rolling_hash(word_hashes[start:end], max(end - start, 1))
            else:
                sorted_shingles = np.sort(shingles[start : end - width + 1])
                yield sorted_shingles[run_start_mask(sorted_shingles)]


def compute_set_signatures(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Compute each shingle set's ``size``, ``digest`` and ``prefix``, with tokens in ascending document frequency.

    If two sets meet the threshold, the larger set's prefix contains one of the first ``indexed`` tokens of the smaller
    (Xiao et al., WWW 2008). Tokens that occur only once in the corpus are dropped, so most prefixes are empty.
    """
    num_partitions = (
        texts.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
    ) // PART_BYTES + 1
    by_partition = texts.withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.lit(num_partitions))
    ).groupBy("part")

    def emit_local_counts(key: tuple, partition: pa.Table) -> pa.Table:
        token_groups = KeyGroups(
            _tokens(list(shingle_sets(partition.to_batches(), width)))
        )
        return pa.table(
            token_groups.send(key[0].as_py(), num_partitions, token_groups.sizes)
        )

    def build_signatures(partition: pa.Table, replies: pa.Table) -> pa.Table:
        doc_shingles = list(shingle_sets(partition.to_batches(), width))
        (tokens,) = keys = _tokens(doc_shingles)
        frequencies = KeyGroups(keys).spread(ShardMessages.open(replies, 1).records[0])
        sizes = np.array([len(shingles) for shingles in doc_shingles])
        spans = pairwise(lengths_to_bounds(sizes))
        prefixes, indexed_lengths = zip(
            *(
                _select_prefix_tokens(
                    tokens[start:end], frequencies[start:end], threshold
                )
                for start, end in spans
            )
        )
        return pa.table(
            {
                "doc_id": partition["doc_id"],
                "size": sizes,
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in doc_shingles
                ],
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "indexed": pa.array(indexed_lengths, pa.int64()),
            }
        )

    doc_frequencies = materialize(
        by_partition.applyInArrow(emit_local_counts, MESSAGE_SCHEMA)
        .groupBy("target")
        .applyInArrow(_sum_document_frequencies, MESSAGE_SCHEMA)
    )
    signatures = materialize(
        by_partition.cogroup(doc_frequencies.groupBy("target")).applyInArrow(
            build_signatures, _SIGNATURE_SCHEMA
        )
    )
    discard(doc_frequencies)
    return signatures


def _tokens(doc_shingles: list[np.ndarray]) -> np.ndarray:
    return (np.concatenate(doc_shingles) >> np.uint64(64 - TOKEN_BITS)).view(np.int64)[
        None
    ]


def _sum_document_frequencies(parcels: pa.Table) -> pa.Table:
    """Sum the local token counts and reply to each partition with its tokens' global document frequencies."""
    messages = ShardMessages.open(parcels, 2)
    token_groups = KeyGroups(messages.records[:1])
    return messages.reply(token_groups.spread(token_groups.sum(messages.records[1])))


def _select_prefix_tokens(
    tokens: np.ndarray, frequencies: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, int]:
    """Return a sorted set's prefix tokens, excluding singletons, and how many are in the shorter indexing prefix."""
    size = len(tokens)
    num_singletons = np.count_nonzero(frequencies == 1)
    prefix_length = size - math.ceil(size * threshold) + 1
    if num_singletons >= prefix_length:
        return tokens[:0], 0
    indexed_length = size - math.ceil(size * 2 * threshold / (1 + threshold)) + 1
    return tokens[
        np.argsort(frequencies, kind="stable")[num_singletons:prefix_length]
    ], max(indexed_length - num_singletons, 0)

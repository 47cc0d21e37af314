"""Shuffle small per-token records without the overhead of one Spark row per token.

Each record is a few non-negative integers, and records are stored as a matrix with one row per field. Each corpus
part pre-aggregates its records by key, so a hot key sends its shard only one record per part. All records with the
same ``source`` and ``target`` are then varint-encoded into a single row, called a message. Spark partitions, shuffles
and stores messages like any other rows.

Responses preserve request order, so they do not need to include keys. Keys are compared by their 64-bit hash.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    lengths_to_bounds,
    from_byte_buffer,
    to_byte_buffer,
    run_start_mask,
    splitmix64,
)

MESSAGE_SCHEMA = "target long, source long, data binary"

# Approximate number of records a task holds in memory at once.
SHARD_RECORDS = 1_000_000


def get_shard_count(n_records: int) -> int:
    """Return the number of shards needed for about ``SHARD_RECORDS`` records per shard."""
    return n_records // SHARD_RECORDS + 1


def hash_keys(keys: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash for each column of a key matrix."""
    hashes = np.ones(keys.shape[1], np.uint64)
    for field in keys:
        hashes = splitmix64(hashes + field.astype(np.uint64))
    return hashes


class KeyGroups:
    """Records grouped by key. Groups are sorted by hash, and therefore by shard."""

    def __init__(self, keys: np.ndarray):
        hashes = hash_keys(keys)
        self._order = np.argsort(hashes)
        self._starts = np.flatnonzero(run_start_mask(hashes[self._order]))
        unique_indices = self._order[self._starts]
        self._hashes = hashes[unique_indices]
        self.keys = keys.take(unique_indices, axis=1)
        self.sizes = np.diff(self._starts, append=len(hashes))

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Sum per-record values within each group."""
        return np.add.reduceat(values[self._order], self._starts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Expand per-group values to one value per record, in the original record order."""
        expanded = np.empty(len(self._order), values.dtype)
        expanded[self._order] = np.repeat(values, self.sizes)
        return expanded

    def send(self, source: int, n_shards: int, *values: np.ndarray) -> pa.RecordBatch:
        """Hash-partition the keys and their values into one message per target shard."""
        shard_ids = (
            (self._hashes >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
        ).astype(np.int64)
        starts = np.flatnonzero(run_start_mask(shard_ids))
        data = encode_varints(
            np.vstack([self.keys, *values]), np.append(starts, len(shard_ids))
        )
        return pa.record_batch(
            {
                "target": shard_ids[starts],
                "source": np.full(len(starts), source),
                "data": data,
            }
        )


class ShardMessages(NamedTuple):
    """The messages received by one shard, their decoded ``records`` and each message's ``bounds`` within them."""

    parcels: pa.Table
    records: np.ndarray
    bounds: np.ndarray

    @classmethod
    def open(cls, messages: pa.Table, n_fields: int) -> ShardMessages:
        """Decode messages sorted by source, so that floating-point sums are deterministic across task retries."""
        messages = messages.sort_by("source")
        return cls(
            messages, *decode_varints(messages["data"].combine_chunks(), n_fields)
        )

    def reply(self, *values: np.ndarray) -> pa.Table:
        """Build response messages that return each record's values to its source."""
        data = encode_varints(np.vstack(values), self.bounds)
        return pa.table(
            {
                "target": self.parcels["source"],
                "source": self.parcels["target"],
                "data": data,
            }
        )


def group_responses_by_part(responses: DataFrame, output_col: str) -> DataFrame:
    """Collect the responses for each requesting ``part`` in key order. Each list is bounded by the part's size."""
    sorted_responses = F.sort_array(F.collect_list(F.struct("source", "data")))
    return responses.groupBy(F.col("target").alias("part")).agg(
        sorted_responses["data"].alias(output_col)
    )


def encode_varints(records: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Encode records as LEB128 varints: one binary value per pair of adjacent ``bounds``, or one in all by default."""
    remaining = records.T.astype(np.int64, order="C").ravel()
    sizes = np.ones(len(remaining), np.uint8)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        sizes += remaining >= 1 << bits
    starts = lengths_to_bounds(sizes)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(positions):
        has_more = remaining > 127
        data[positions] = remaining.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        pending = np.flatnonzero(has_more)
        positions = positions[pending] + 1
        remaining = remaining[pending] >> 7
    return from_byte_buffer(
        data, starts[[0, -1] if bounds is None else bounds * len(records)]
    )


def decode_varints(encoded: pa.Array, n_fields: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_varints`` into records and their bounds."""
    data, bounds = to_byte_buffer(encoded)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    sizes = np.diff(ends, prepend=-1).astype(np.uint8)
    for offset_from_end in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > offset_from_end)
        values[pending] = (
            values[pending] << 7 | data[ends[pending] - offset_from_end] & 127
        )
    return values.reshape(-1, n_fields).T, np.searchsorted(ends, bounds) // n_fields

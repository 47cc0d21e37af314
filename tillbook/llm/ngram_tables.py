"""Hash-partitioned tables keyed by n-grams of word ids. Lookups use a shuffle instead of a broadcast."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.corpus import materialize
from tillbook.llm.parcels import (
    MESSAGE_SCHEMA,
    ShardMessages,
    KeyGroups,
    hash_keys,
    encode_varints,
    get_shard_count,
    decode_varints,
)


def map_parts(
    parts: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each row of a DataFrame with large rows, passing it as a single-row Arrow batch."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (func(batch.slice(index, 1)) for index in range(len(batch)))

    return parts.mapInArrow(map_batches, schema)


@dataclass(frozen=True)
class NgramTable:
    """Records of ``key_fields`` word ids and ``value_fields`` values, stored as one (part, data) row per shard."""

    rows: DataFrame
    shards: int
    key_fields: int
    value_fields: int

    @classmethod
    def build(
        cls,
        messages: DataFrame,
        n_shards: int,
        field_counts: tuple[int, int, int],
        combine: Callable[..., Sequence[np.ndarray]],
    ) -> NgramTable:
        """Build a table by reducing messages to one record per key.

        ``field_counts`` gives the number of key fields, input values and output values. ``combine`` takes a shard's
        ``KeyGroups`` and the input values, and returns the aggregated values to store.
        """
        key_fields, input_fields, value_fields = field_counts

        def reduce_shard(shard_messages: pa.Table) -> pa.Table:
            records = ShardMessages.open(
                shard_messages, key_fields + input_fields
            ).records
            groups = KeyGroups(records[:key_fields])
            aggregated = np.vstack(
                [groups.keys, *combine(groups, *records[key_fields:])]
            )
            return pa.table(
                {
                    "part": shard_messages["target"][:1],
                    "data": encode_varints(aggregated),
                }
            )

        rows = materialize(
            messages.groupBy("target").applyInArrow(
                reduce_shard, "part long, data binary"
            )
        )
        return cls(rows, n_shards, key_fields, value_fields)

    def look_up(
        self,
        parts: DataFrame,
        key_func: Callable[[pa.RecordBatch], np.ndarray],
        total_keys: int,
    ) -> DataFrame:
        """Look up the distinct keys that ``key_func`` extracts from each part and return the response messages.

        Missing keys get zeros. If ``total_keys`` is far more than the table was sized for, each shard is replicated
        across several tasks.
        """
        n_shards = self.shards
        key_fields = self.key_fields
        n_fields = self.key_fields + self.value_fields

        def build_requests(row: pa.RecordBatch) -> pa.RecordBatch:
            return KeyGroups(key_func(row)).send(row["part"][0].as_py(), n_shards)

        def build_responses(messages: pa.Table, shard: pa.Table) -> pa.Table:
            received, (records, _) = ShardMessages.open(
                messages, key_fields
            ), decode_varints(shard["data"].combine_chunks(), n_fields)
            stored_hashes = hash_keys(records[:key_fields])
            query_hashes = hash_keys(received.records)
            if not len(stored_hashes):
                return received.reply(
                    *np.zeros((n_fields - key_fields, len(query_hashes)), np.int64)
                )
            idx = np.minimum(
                np.searchsorted(stored_hashes, query_hashes), len(stored_hashes) - 1
            )
            return received.reply(
                *(
                    values[idx] * (stored_hashes[idx] == query_hashes)
                    for values in records[key_fields:]
                )
            )

        n_replicas = max(get_shard_count(total_keys) // n_shards, 1)
        requests = map_parts(parts, build_requests, MESSAGE_SCHEMA).withColumn(
            "copy", F.pmod(F.hash("source"), F.lit(n_replicas))
        )
        replicas = self.rows.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        cogrouped = requests.groupBy("target", "copy").cogroup(
            replicas.groupBy("part", "copy")
        )
        return materialize(cogrouped.applyInArrow(build_responses, MESSAGE_SCHEMA))


def decode_lookup_responses(
    responses: pa.Array, keys: np.ndarray, value_fields: int
) -> list[np.ndarray]:
    """Decode a part's responses, given as a single-row list array, into value arrays aligned with ``keys``."""
    groups = KeyGroups(keys)
    return [
        groups.spread(values)
        for values in decode_varints(responses.flatten(), value_fields)[0]
    ]

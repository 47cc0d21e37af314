"""Deduplicate substrings using suffix arrays built by prefix-free parsing.

A window is a substring of the minimum duplicate length. Identical windows are adjacent in suffix order, and all but
the earliest occurrence are removed. Suffixes are sorted per shard, using two levels of parsing:

1. A window's anchor is its minimizer, the smallest rolling hash inside it. A new phrase starts when the anchor
   changes, and phrases overlap so that each window lies in exactly one. Identical windows always share an anchor.
2. Spark deduplicates this parse into a dictionary holding the first occurrence of each phrase. A phrase with a unique
   anchor shares no window with other entries, and later occurrences duplicate the first, so neither needs sorting.
3. The remaining entries are hash-partitioned into shards by anchor. Each shard is repetitive by construction, and
   ``suffix_order`` sorts its suffixes using the suffix arrays of a finer-grained dictionary and parse.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    lengths_to_bounds,
    from_byte_buffer,
    split_batches,
    concat_ranges,
    to_byte_buffer,
    run_start_mask,
)
from tillbook.llm.corpus import materialize, get_document_texts, join_text
from tillbook.llm.suffix_order import hash_bytes, sort_suffixes
from tillbook.sources.scratch import discard
from tillbook.sources.shipping import ship_package

# The anchor never changes in periodic text, so phrases are split after this many windows to bound their length.
MAX_PHRASE_WINDOWS = 128

_PHRASE_SCHEMA = "doc_id long, start long, windows long, anchor long, digest long"
_SPAN_SCHEMA = "doc_id long, start long, end long"
_PARSE_CHUNK_BYTES = 200_000
_REMOVAL_CHUNK_BYTES = 4_000_000


def remove_repeats(
    documents: DataFrame, *, min_bytes: int = 100, shard_phrases: int = 4096
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Texts are compared as UTF-8 bytes, occurrences are ordered by ``doc_id`` and then start offset, and substrings never
    cross document boundaries. Returns each ``doc_id`` with its ``n_bytes``, the sorted, maximal ``removed`` spans
    (start, exclusive end), and the remaining bytes in ``kept``. A span may end inside a multi-byte character.

    Each shard holds about ``shard_phrases`` phrases. A skewed anchor with more distinct phrases than that, such as a
    footer following millions of different sentences, is partitioned by window instead, with the same result.

    Null text is treated as empty. Rows that share an id count as one document, and rows with a null id are dropped.
    """
    if min_bytes < 2:
        raise ValueError("A repeat must be at least two bytes long.")
    ship_package(documents.sparkSession)
    texts = get_document_texts(documents)
    spans = _find_repeated_spans(texts, min_bytes, shard_phrases)
    schema = "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary"
    return texts.join(spans, "doc_id", "left").mapInArrow(_remove_spans, schema)


def _find_repeated_spans(texts: DataFrame, width: int, shard_phrases: int) -> DataFrame:
    """Return the sorted, possibly overlapping ``spans`` of duplicate text for each document that has any."""
    all_phrases = materialize(
        texts.mapInArrow(partial(_parse_phrase_batches, width=width), _PHRASE_SCHEMA)
    )
    repeated_anchors = materialize(
        all_phrases.groupBy("anchor").count().where("count > 1").select("anchor")
    )
    phrases = materialize(all_phrases.join(repeated_anchors, "anchor", "left_semi"))
    discard(all_phrases, repeated_anchors)

    dictionary = _first_occurrences(phrases, "digest", "anchor", "windows")
    shared_anchors = materialize(
        dictionary.groupBy("anchor").count().where("count > 1")
    )
    candidates = dictionary.join(shared_anchors, "anchor").withColumn(
        "crowded", F.col("count") > shard_phrases
    )
    entries = _with_phrase_bytes(candidates, texts, width)

    unskewed_entries = entries.where("NOT crowded")
    shard_id = F.pmod(
        F.xxhash64("anchor"), F.lit(unskewed_entries.count() // shard_phrases + 1)
    ).alias("shard")
    shards = unskewed_entries.select(shard_id, "doc_id", "start", "phrase").groupBy(
        "shard"
    )
    shard_spans = shards.applyInArrow(
        lambda shard: _find_repeats_in_shard(shard, width), _SPAN_SCHEMA
    )

    skewed_windows = _explode_windows(entries.where("crowded"), width)
    first_windows = _first_occurrences(skewed_windows, "digest")
    spans = materialize(
        shard_spans.union(_get_duplicate_occurrence_spans(phrases, dictionary, width))
        .union(_get_duplicate_occurrence_spans(skewed_windows, first_windows, width))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
    discard(phrases, dictionary, shared_anchors, entries, first_windows)
    return spans


def _parse_phrase_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each phrase's position, number of ``windows``, and the ``anchor`` and ``digest`` that identify its text."""
    for chunk in split_batches(batches, _PARSE_CHUNK_BYTES):
        data, bounds = to_byte_buffer(chunk["text"])
        doc_idx, starts, window_counts, anchors = _split_into_phrases(
            data, bounds, width
        )
        phrases = map(
            data.tobytes().__getitem__,
            map(slice, starts.tolist(), (starts + window_counts + width - 1).tolist()),
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_idx),
                "start": starts - bounds[doc_idx],
                "windows": window_counts,
                "anchor": anchors.view(np.int64),
                "digest": np.fromiter(
                    map(xxhash.xxh3_64_intdigest, phrases), np.uint64, len(starts)
                ).view(np.int64),
            }
        )


def _split_into_phrases(
    data: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Split texts into phrases and return each phrase's document index, start offset, window count and anchor."""
    anchor_bytes = min(32, (width + 2) // 3)
    hashes = hash_bytes(data, anchor_bytes)
    anchors = _sliding_minimum(hashes, width - anchor_bytes + 1)
    is_run_start = run_start_mask(anchors)
    is_run_start[bounds[bounds < len(anchors)]] = True

    # Periodic text repeats without changing its anchor. Also split where the anchor's first occurrence leaves the
    # window, so that a phrase with a unique anchor never contains a duplicate window.
    anchor_exits = np.flatnonzero(hashes[: len(anchors)][:-1] == anchors[:-1])
    is_run_start[
        anchor_exits[
            run_start_mask(
                np.searchsorted(np.flatnonzero(is_run_start), anchor_exits, "right")
            )
        ]
        + 1
    ] = True

    run_starts = np.flatnonzero(is_run_start)
    doc_idx = np.searchsorted(bounds, run_starts, "right") - 1
    run_ends = np.minimum(
        np.append(run_starts[1:], len(anchors)), bounds[doc_idx + 1] - width + 1
    )
    phrase_counts = (
        np.maximum(run_ends - run_starts, 0) + MAX_PHRASE_WINDOWS - 1
    ) // MAX_PHRASE_WINDOWS
    run_idx = np.repeat(np.arange(len(run_starts)), phrase_counts)
    starts = (
        run_starts[run_idx]
        + concat_ranges(np.zeros_like(phrase_counts), phrase_counts)
        * MAX_PHRASE_WINDOWS
    )
    return (
        doc_idx[run_idx],
        starts,
        np.minimum(run_ends[run_idx] - starts, MAX_PHRASE_WINDOWS),
        anchors[starts],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _first_occurrences(occurrences: DataFrame, *key_cols: str) -> DataFrame:
    """Return the earliest ``doc_id`` and ``start`` for each distinct combination of ``key_cols``."""
    earliest = occurrences.groupBy(*key_cols).agg(
        F.min(F.struct("doc_id", "start")).alias("place")
    )
    return materialize(earliest.select(*key_cols, "place.*"))


def _get_duplicate_occurrence_spans(
    occurrences: DataFrame, earliest: DataFrame, width: int
) -> DataFrame:
    """Return the spans of all but the earliest occurrences. Joining on position avoids skew from frequent content."""
    duplicates = occurrences.join(earliest, ["doc_id", "start"], "left_anti")
    return duplicates.select(
        "doc_id", "start", (F.col("start") + F.col("windows") + width - 1).alias("end")
    )


def _with_phrase_bytes(entries: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Add each entry's ``phrase`` bytes. Entries are grouped by document so that each text is joined only once."""

    def with_phrase(entry: Column) -> Column:
        return entry.withField(
            "phrase",
            F.substring("text", entry["start"] + 1, entry["windows"] + width - 1),
        )

    entry_list = F.collect_list(
        F.struct("start", "windows", "anchor", "crowded")
    ).alias("entries")
    entries_by_doc = materialize(entries.groupBy("doc_id").agg(entry_list))
    joined = join_text(
        entries_by_doc, texts.withColumn("text", F.col("text").cast("binary"))
    )
    phrases = materialize(
        joined.select("doc_id", F.inline(F.transform("entries", with_phrase)))
    )
    discard(entries_by_doc)
    return phrases


def _explode_windows(entries: DataFrame, width: int) -> DataFrame:
    """Explode the entries into one occurrence row per window."""
    return entries.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("windows") - 1))
    ).select(
        "doc_id",
        (F.col("start") + F.col("offset")).alias("start"),
        F.lit(1).alias("windows"),
        F.unhex(F.md5(F.substring("phrase", F.col("offset") + 1, width))).alias(
            "digest"
        ),
    )


def _find_repeats_in_shard(entries: pa.Table, width: int) -> pa.Table:
    """Group identical windows by suffix sorting and return spans covering all but the earliest in each group."""
    # Sort so that offsets within the shard follow corpus order.
    entries = entries.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data, bounds = to_byte_buffer(entries["phrase"].combine_chunks())
    suffix_array = sort_suffixes(
        data, bounds, concat_ranges(bounds[:-1], np.diff(bounds) - width + 1)
    )

    windows = sliding_window_view(data, width)[suffix_array]
    group_starts = np.flatnonzero(
        np.append(True, (windows[1:] != windows[:-1]).any(axis=1))
    )
    is_duplicate = np.zeros(len(data) + 1, bool)
    is_duplicate[suffix_array] = True
    is_duplicate[np.minimum.reduceat(suffix_array, group_starts)] = False

    starts, stops = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    entry_idx = np.searchsorted(bounds, starts, "right") - 1
    shift = entries["start"].to_numpy()[entry_idx] - bounds[entry_idx]
    doc_ids = entries["doc_id"].take(entry_idx)
    return pa.table(
        {"doc_id": doc_ids, "start": starts + shift, "end": stops + width - 1 + shift}
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's overlapping or adjacent spans and remove them from its text."""
    for chunk in split_batches(batches, _REMOVAL_CHUNK_BYTES):
        data, bounds = to_byte_buffer(chunk["text"])
        spans = chunk["spans"].flatten()
        doc_idx = np.repeat(
            np.arange(len(chunk)),
            chunk["spans"].value_lengths().fill_null(0).to_numpy(),
        )
        starts = spans.field("start").to_numpy() + bounds[doc_idx]
        running_max_end = np.maximum.accumulate(
            spans.field("end").to_numpy() + bounds[doc_idx]
        )
        is_new_span = run_start_mask(doc_idx) | (starts > np.roll(running_max_end, 1))
        doc_idx = doc_idx[is_new_span]
        starts = starts[is_new_span]
        ends = running_max_end[np.roll(is_new_span, -1)]

        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        kept_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        span_bounds = np.searchsorted(doc_idx, np.arange(len(bounds)))
        removed_spans = pa.StructArray.from_arrays(
            [starts - bounds[doc_idx], ends - bounds[doc_idx]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(bounds),
                "removed": pa.ListArray.from_arrays(span_bounds, removed_spans),
                "kept": from_byte_buffer(
                    kept_bytes, bounds - lengths_to_bounds(ends - starts)[span_bounds]
                ),
            }
        )

"""Test suffix sorting against a naive sort, and substring deduplication against a brute-force sliding window."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_by_id,
    documents,
    replace_random_words,
    edge_case_rows,
    random_text,
    load_sample_rows,
    deduplicate_texts,
)
from tillbook.llm.arrays import lengths_to_bounds
from tillbook.llm.substring_dedup import remove_repeats
from tillbook.llm.suffix_order import sort_suffixes

STORY = random_text(1, 300)
FOOTER = random_text(2, 17)
ASCII = random_text(3, 80).encode("ascii", "ignore").decode()
FRAGMENTS = [b"a", b"\x00", b"\xff", b"banana", b"mississippi river"]
ROWS = [
    (1, f"<{ASCII}>"),
    (2, f"[{ASCII[:99]}]"),
    (3, f"({ASCII[100:200]})"),
    (4, ASCII[300:360]),
    (5, ASCII[360:420]),
    (6, f"{random_text(4, 30)} | {random_text(4, 30)}"),
    (7, ASCII[200:300] + ASCII[:100]),
    *((8 + extra, f"{extra}~ " * (34 + extra)) for extra in range(4)),
    *((doc_id, replace_random_words(STORY, doc_id, 8)) for doc_id in range(20, 40)),
    *(
        (doc_id, f"{random_text(doc_id, 12)} {FOOTER} {random_text(-doc_id, 12)}")
        for doc_id in range(40, 120)
    ),
    *edge_case_rows(),
]


def brute_force_substring_dedup(texts: dict[int, str], width: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id, text in texts.items():
        data = text.encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - width + 1):
            removed_mask[start : start + width] |= data[start : start + width] in seen
            seen.add(data[start : start + width])
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results[doc_id] = (
            len(data),
            spans,
            np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
        )
    return results


def removed(spark, rows, **options) -> dict[int, tuple]:
    result = collect_by_id(remove_repeats(documents(spark, rows), **options))
    spans = {
        doc_id: [[span["start"], span["end"]] for span in row["removed"]]
        for doc_id, row in result.items()
    }
    return {
        doc_id: (row["n_bytes"], spans[doc_id], row["kept"])
        for doc_id, row in result.items()
    }


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS), min_size=1), min_size=1))
def test_suffix_order_matches_naive_sort(fragment_lists):
    texts = [b"".join(fragments) for fragments in fragment_lists]
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = lengths_to_bounds([len(text) for text in texts])
    assert [
        suffixes[index] for index in sort_suffixes(data, bounds, np.arange(len(data)))
    ] == sorted(suffixes)


@pytest.mark.parametrize(
    "options", [{}, {"shard_phrases": 16}, {"min_bytes": 17}], ids=str
)
def test_dedup_matches_brute_force(spark, options):
    assert removed(spark, ROWS, **options) == brute_force_substring_dedup(
        deduplicate_texts(ROWS), options.get("min_bytes", 100)
    )


def test_dedup_matches_brute_force_on_sample_documents(spark, larger_sample_dir):
    rows = load_sample_rows(larger_sample_dir)
    assert removed(spark, rows) == brute_force_substring_dedup(
        deduplicate_texts(rows), 100
    )


def test_texts_shorter_than_min_bytes_are_unchanged(spark):
    result = removed(spark, [(1, "tiny"), (2, "tiny"), (3, None)])
    assert result == {1: (4, [], b"tiny"), 2: (4, [], b"tiny"), 3: (0, [], b"")}

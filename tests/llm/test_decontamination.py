"""Test benchmark decontamination against a brute-force search and the reference SQL."""

from __future__ import annotations

import pytest

from tests.llm.corpora import (
    split_alphanumeric_words,
    collect_by_id,
    documents,
    edge_case_rows,
    random_text,
    deduplicate_texts,
    run_reference_sql,
)
from tests.support import assert_same_rows
from tillbook.llm import decontamination, queries

QUESTION = random_text(1, 30).split()
BENCHMARK = [
    (1, " ".join(QUESTION)),
    (1, " ".join(QUESTION)),
    (10, " ".join(QUESTION[10:25])),
    (2, "Short, ITEM!"),
    (2, "again again again"),
    (3, "solo"),
    (4, None),
    (5, "?!"),
    (None, "an item that has no id"),
    (6, random_text(2, 20, vocabulary=2)),
]
ROWS = [
    (1, ", ".join(QUESTION).replace("k", "K")),
    (2, " ".join(QUESTION[:12])),
    (3, f"{' '.join(QUESTION[:13])} {random_text(3, 247)}"),
    (4, f"{random_text(4, 248)} {' '.join(QUESTION[-13:])}"),
    (5, " ".join(reversed(QUESTION))),
    (6, "a short item, solo"),
    (7, "solo"),
    (8, "An item that has no id."),
    (9, " ".join([*QUESTION[:12], "other", *QUESTION[13:25]])),
    (10, random_text(5, 6000, vocabulary=2)),
    *edge_case_rows(),
]


def reference_contamination(text: str) -> tuple[int, int, list[int], bool]:
    words = split_alphanumeric_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK:
        item_words = split_alphanumeric_words(item_text or "")
        width = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if item_words
        }
        for i in range(len(words)):
            if tuple(words[i : i + width]) in ngrams:
                hit_positions.update(range(i, i + width))
                item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(item_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("broadcast_rows", [decontamination.MAX_BROADCAST_ROWS, 0])
def test_contamination_matches_brute_force(
    spark, monkeypatch, configure, broadcast_rows
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", broadcast_rows)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    benchmark_df = spark.createDataFrame(BENCHMARK, "item_id long, text string")
    actual = collect_by_id(
        decontamination.find_contamination(documents(spark, ROWS), benchmark_df)
    )
    summary = {
        key: (row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"])
        for key, row in actual.items()
    }
    assert summary == {
        doc_id: reference_contamination(text)
        for doc_id, text in deduplicate_texts(ROWS).items()
    }
    assert (actual[3]["contaminated"], actual[4]["contaminated"]) == (True, False)
    assert actual[6]["passages"] == [
        {"start": 1, "length": 2},
        {"start": 3, "length": 1},
    ]


def test_shared_instructions_are_attributed_to_all_matching_items(spark):
    instructions = random_text(6, 40)
    prefixed_ids = list(range(0, 900, 3))
    items = [
        (n, f"{instructions * (n in prefixed_ids)} item{n} {random_text(1000 + n, 13)}")
        for n in range(900)
    ]
    rows = [
        (1, f"{instructions} gap " * 2000),
        (2, f"{instructions} gap {random_text(1001, 13)}"),
        (3, random_text(1003, 13)),
    ]
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    actual = collect_by_id(
        decontamination.find_contamination(documents(spark, rows), benchmark_df)
    )
    summary = {key: (row["n_hit"], row["item_ids"]) for key, row in actual.items()}
    assert summary == {
        1: (80_000, prefixed_ids),
        2: (53, sorted([*prefixed_ids, 1])),
        3: (13, [3]),
    }


def test_empty_benchmark_drops_no_documents(spark):
    benchmark_df = spark.createDataFrame([], "item_id long, text string")
    assert set(
        collect_by_id(
            decontamination.drop_contaminated(documents(spark, ROWS[:3]), benchmark_df)
        )
    ) == {1, 2, 3}


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(sample_dir, "decontamination")
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.decontamination(spark, sample_dir), expected)

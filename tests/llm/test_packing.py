"""Test packing with an exact round trip, and cutting-stock plans against brute force and known optima."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from itertools import accumulate, groupby, product
from operator import itemgetter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    collect_by_id,
    documents,
    edge_case_rows,
    random_text,
    load_sample_rows,
    deduplicate_texts,
)
from tillbook.llm import queries
from tillbook.llm.cutting_stock import (
    find_best_pattern,
    solve_cutting_stock,
    plan_exact_lengths,
    solve_relaxation,
)
from tillbook.llm.packing import assemble_sequences, pack_documents, plan_packing
from tillbook.llm.tokenization import tokenize


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_bytes(
    texts: dict[int, str], name: str = "word_bpe_49k.json"
) -> dict[int, bytes]:
    encodings = Tokenizer.from_file(tokenizer_file(name)).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    return {
        doc_id: np.array([*encoding.ids, 1], "<u4").tobytes()
        for doc_id, encoding in zip(texts, encodings)
    }


def check_and_count_tokens(
    pieces: list[dict], id_col: str, offset_col: str
) -> dict[int, int]:
    """Return the token count per document or sequence, asserting that its pieces are contiguous from offset 0."""
    totals = {}
    for group_id, group in groupby(
        sorted(pieces, key=itemgetter(id_col, offset_col)), itemgetter(id_col)
    ):
        offsets, lengths = zip(*map(itemgetter(offset_col, "length"), group))
        *expected_offsets, totals[group_id] = accumulate(lengths, initial=0)
        assert list(offsets) == expected_offsets and min(lengths) > 0
    return totals


def test_packing_round_trips_token_ids(spark):
    rows = [
        *((n, random_text(n, 7 * n)) for n in range(120)),
        (500, "It's ΟΔΟΣ <|endoftext|>'ll ́a"),
        *edge_case_rows(),
    ]
    packed_df = pack_documents(documents(spark, rows))
    pieces = packed_df.toArrow().to_pylist()
    sequences = collect_by_id(assemble_sequences(packed_df, pad_id=7), "sequence_id")
    restored = dict.fromkeys(deduplicate_texts(rows), b"")
    for piece in sorted(pieces, key=itemgetter("start")):
        sequence = sequences[piece["sequence_id"]]["ids"]
        restored[piece["doc_id"]] += sequence[4 * piece["offset"] :][
            : 4 * piece["length"]
        ]
    assert restored == reference_token_bytes(deduplicate_texts(rows))
    for sequence_id, token_count in check_and_count_tokens(
        pieces, "sequence_id", "offset"
    ).items():
        padding = np.frombuffer(sequences[sequence_id]["ids"], "<u4")[
            token_count:
        ].tolist()
        assert padding == [7] * (
            0 if token_count.bit_count() == 1 else 2048 - token_count
        )


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark):
    rows = [(1, "  two  spaces\nand a line "), (2, None)]
    result = collect_by_id(
        tokenize(
            documents(spark, rows), tokenizer_path=tokenizer_file("byte_bpe_50k.json")
        )
    )
    assert {
        doc_id: row["ids"] for doc_id, row in result.items()
    } == reference_token_bytes(deduplicate_texts(rows), "byte_bpe_50k.json")


@pytest.mark.parametrize(
    ("lengths", "most_pieces"),
    [
        ([1100] * 300, 470),
        ([2048, 4096, 2049, 1, 2046] * 40, 340),
        ([1500, 548, 1024, 1024, 8, 2040] * 50, 350),
    ],
    ids=["no two fit", "at the limit", "pairs"],
)
def test_packing_is_efficient_across_length_distributions(spark, lengths, most_pieces):
    lengths_df = spark.createDataFrame(
        enumerate(lengths), "doc_id long, doc_tokens long"
    )
    pieces = plan_packing(lengths_df).toArrow().to_pylist()
    sequence_lengths = check_and_count_tokens(pieces, "sequence_id", "offset")
    assert check_and_count_tokens(pieces, "doc_id", "start") == dict(enumerate(lengths))
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 2048
    )
    assert len(sequence_lengths) <= 1.01 * sum(lengths) / 2048 + 1
    assert len(pieces) <= most_pieces


@pytest.mark.parametrize(("length", "max_waste"), [(9, 0.01), (20, 1)])
def test_short_documents_fill_sequences_without_splitting(spark, length, max_waste):
    docs_per_sequence = 2048 // length
    lengths_df = spark.range(10 * docs_per_sequence).selectExpr(
        "id AS doc_id", f"{length}L AS doc_tokens"
    )
    pieces = plan_packing(lengths_df, max_waste=max_waste).toArrow().to_pylist()
    assert check_and_count_tokens(pieces, "sequence_id", "offset") == dict.fromkeys(
        range(10), docs_per_sequence * length
    )
    assert len(pieces) == 10 * docs_per_sequence


def test_packing_query_limits_padding_and_document_splits(spark, larger_sample_dir):
    token_bytes = reference_token_bytes(
        deduplicate_texts(load_sample_rows(larger_sample_dir))
    )
    pieces = queries.packing(spark, larger_sample_dir).toArrow().to_pylist()
    for piece in pieces:
        assert piece["ids_crc32"] == zlib.crc32(
            token_bytes[piece["doc_id"]][4 * piece["start"] :][: 4 * piece["length"]]
        )
    lengths = check_and_count_tokens(pieces, "doc_id", "start")
    assert (
        lengths
        == {piece["doc_id"]: piece["doc_tokens"] for piece in pieces}
        == {n: len(token_bytes[n]) // 4 for n in token_bytes}
    )
    assert sum(lengths.values()) > 0.99 * 2048 * len(
        check_and_count_tokens(pieces, "sequence_id", "offset")
    )
    assert len(pieces) < 1.03 * sum(-(-length // 2048) for length in lengths.values())


def test_lp_relaxation_reaches_known_optimum():
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    patterns, amounts = solve_relaxation(sizes, demand, 100)
    assert amounts.sum() == pytest.approx(452.25)
    assert amounts @ patterns == pytest.approx(demand)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(2, 20), st.floats(-1, 1), min_size=1, max_size=4))
def test_knapsack_finds_highest_value_pattern(price_by_size):
    sizes, prices = map(np.array, zip(*sorted(price_by_size.items())))
    feasible_patterns = [
        counts
        for counts in product(*(range(20 // size + 1) for size in sizes))
        if sizes @ counts <= 20
    ]
    pattern = find_best_pattern(sizes, prices, 20)
    assert sizes @ pattern <= 20
    assert prices @ pattern == pytest.approx(
        max(prices @ counts for counts in feasible_patterns), abs=1e-9
    )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10) | st.integers(1, 10**11)))
def test_cutting_stock_plan_meets_demand_exactly(demand):
    planned_counts = Counter()
    for pattern, bin_count in solve_cutting_stock(demand, 40):
        assert sum(size * count for size, count in pattern.items()) <= 40
        planned_counts.update(
            {size: count * bin_count for size, count in pattern.items()}
        )
    assert planned_counts == demand


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 160), st.integers(1, 10) | st.integers(1, 10**11))
)
def test_exact_length_plan_meets_demand_exactly(demand):
    planned_counts = Counter()
    for pattern, bin_count in plan_exact_lengths(demand, 160, 8):
        assert sum(length * count for length, count in pattern.items()) <= 160
        planned_counts.update(
            {length: count * bin_count for length, count in pattern.items()}
        )
    assert planned_counts == demand

"""Test near-duplicate detection against brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    collect_by_id,
    documents,
    replace_random_words,
    edge_case_rows,
    random_text,
    load_sample_rows,
    deduplicate_texts,
    split_on_whitespace,
)
from tillbook.llm import shingles
from tillbook.llm.count_tree import CountTree, count_vectors
from tillbook.llm.jaccard_join import find_near_duplicates, find_similar_pairs

CHAIN = random_text(1, 400).split()
BOUNDARY = [f"w{n}" for n in range(44)]
BOILERPLATE = random_text(2, 90)
ROWS = [
    (1, " ".join(BOUNDARY)),
    (2, " ".join(BOUNDARY[:34])),
    (3, " ".join(BOUNDARY[11:])),
    (4, "Only three words"),
    (5, "only\tthree  WORDS\n"),
    (6, "only three words more"),
    *((100 + n, " ".join(CHAIN[10 * n : 10 * n + 80])) for n in range(30)),
    *(
        (200 + n, replace_random_words(random_text(3, 150), n, n % 7))
        for n in range(120)
    ),
    *((400 + n, f"{BOILERPLATE} {random_text(n % 25, n % 40)}") for n in range(80)),
    *edge_case_rows(),
]


def reference_shingle_sets(texts: dict[int, str], width: int) -> dict[int, set[str]]:
    sets = {}
    for doc_id, text in texts.items():
        words = split_on_whitespace(text)
        sets[doc_id] = {
            " ".join(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
    return sets


def brute_force_near_duplicates(
    texts: dict[int, str], width: int, threshold: Fraction
) -> dict[int, tuple[int, int, int]]:
    sets = reference_shingle_sets(texts, width)
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(sets[a] & sets[b])
        if overlap and overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap):
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return {
        doc_id: (len(sets[doc_id]), min(component), len(component))
        for doc_id, component in components.items()
    }


def run_jaccard_join(spark, rows, **options) -> dict[int, tuple[int, int, int]]:
    result = collect_by_id(find_near_duplicates(documents(spark, rows), **options))
    return {
        doc_id: (row["n_shingles"], row["component_id"], row["component_size"])
        for doc_id, row in result.items()
    }


def test_components_match_brute_force(spark):
    actual = run_jaccard_join(spark, ROWS)
    assert actual == brute_force_near_duplicates(
        deduplicate_texts(ROWS), 5, Fraction(3, 4)
    )
    assert [actual[doc_id][1] for doc_id in (2, 3, 5, 6, 9002)] == [1, 3, 4, 6, 9002]


def test_small_tiles_and_many_partitions_preserve_components(spark, monkeypatch):
    monkeypatch.setattr(shingles, "PART_BYTES", 50_000)
    assert run_jaccard_join(spark, ROWS, tile_load=2500) == brute_force_near_duplicates(
        deduplicate_texts(ROWS), 5, Fraction(3, 4)
    )


def test_custom_shingle_size_and_threshold_on_sample_documents(spark, sample_dir):
    rows = load_sample_rows(sample_dir)
    assert run_jaccard_join(
        spark, rows, shingle_words=2, threshold=0.4
    ) == brute_force_near_duplicates(deduplicate_texts(rows), 2, Fraction(2, 5))


@pytest.mark.parametrize("tile_load", [300_000, 2500])
def test_pairs_and_link_counts_match_brute_force(spark, tile_load):
    sets = reference_shingle_sets(deduplicate_texts(ROWS), 5)
    overlaps = {(a, b): len(sets[a] & sets[b]) for a, b in combinations(sets, 2)}
    candidates = {
        (a, b): (overlap, len(sets[a]) + len(sets[b]) - overlap)
        for (a, b), overlap in overlaps.items()
        if overlap
    }
    edges = {
        pair: (overlap, union_size)
        for pair, (overlap, union_size) in candidates.items()
        if 4 * overlap >= 3 * union_size
    }
    representatives = {
        b: min(a for a in sets if sets[a] == sets[b]) if sets[b] else b for b in sets
    }

    actual = find_similar_pairs(documents(spark, ROWS), tile_load=tile_load)
    assert {
        doc_id: row["representative"]
        for doc_id, row in collect_by_id(actual.members).items()
    } == representatives
    expected = [
        (a, b, overlap, union_size, overlap / union_size)
        for (a, b), (overlap, union_size) in edges.items()
    ]
    assert sorted(map(tuple, actual.pairs.collect())) == [
        row for row in expected if {*row[:2]} <= {*representatives.values()}
    ]
    degrees = Counter(doc_id for pair in edges for doc_id in pair)
    assert dict(actual.link_counts().collect()) == {
        doc_id: degrees[doc_id] for doc_id in sets
    }


def test_empty_input_yields_no_pairs(spark):
    actual = find_similar_pairs(documents(spark, []))
    assert actual.pairs.isEmpty() and actual.link_counts().isEmpty()


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicates(documents(spark, ROWS), threshold=0)


def test_count_tree_returns_all_similar_sets_with_few_false_positives():
    rng = np.random.default_rng(0)
    pools = rng.integers(0, 2**64, (20, 120), np.uint64)
    arrays = [
        np.unique(rng.choice(pools[n % 20], rng.integers(80, 120), replace=False))
        for n in range(600)
    ]
    vectors = count_vectors(arrays)
    sets = [set(array.tolist()) for array in arrays]
    tree = CountTree(vectors, np.arange(len(arrays)))
    for query in range(40):
        candidates = set(
            tree.search(
                vectors[query], Fraction(3, 4), np.ones(len(arrays), bool)
            ).tolist()
        )
        similar = {
            n
            for n, other in enumerate(sets)
            if 4 * len(other & sets[query]) >= 3 * len(other | sets[query])
        }
        assert similar <= candidates <= set(range(query % 20, len(arrays), 20))

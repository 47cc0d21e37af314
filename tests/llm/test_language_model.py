"""Test the Katz backoff model against a dictionary-based reference whose distributions are verified to sum to 1."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    collect_by_id,
    documents,
    edge_case_rows,
    random_text,
    load_sample_rows,
    deduplicate_texts,
    split_on_whitespace,
)
from tillbook.llm import parcels, queries
from tillbook.llm.language_model import Discounts, fit_katz, score_corpus
from tillbook.llm.word_ids import encode_corpus

ROWS = [
    *((n, random_text(n, n % 50, vocabulary=60)) for n in range(200)),
    *((300 + n, "always the same words") for n in range(20)),
    (402, "always other words, never seen"),
    *edge_case_rows(),
]


class ReferenceKatzModel:
    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for ngram in (ngram for text in texts for ngram in self.grams(text)):
            for start in range(order):
                self.followers[ngram[start:-1]][ngram[-1]] += 1
        counts_of_counts = defaultdict(Counter)
        for context, word_counts in self.followers.items():
            counts_of_counts[len(context)].update(word_counts.values())
        self.taken = [
            Discounts.good_turing(counts_of_counts[length], 5).taken.tolist()
            for length in range(order)
        ]
        self.seen, self.weight = cache(self._seen), cache(self._weight)

    def grams(self, text: str) -> list[tuple[str, ...]]:
        tokens = (
            ["<the start>"] * (self.order - 1)
            + split_on_whitespace(text)
            + ["<the end>"]
        )
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def _seen(self, context: tuple[str, ...]) -> dict[str, float]:
        counts = self.followers.get(context, Counter())
        discounts = self.taken[len(context)]
        discounted_counts = {
            word: count - discounts[min(count, len(discounts) - 1)]
            for word, count in counts.items()
        }
        denominator = counts.total() + (discounted_counts == counts)
        return {word: count / denominator for word, count in discounted_counts.items()}

    def _weight(self, context: tuple[str, ...]) -> float:
        lower_order_mass = (
            sum(self.probability((*context[1:], word)) for word in self.seen(context))
            if context
            else 0
        )
        return (1 - math.fsum(self.seen(context).values())) / (1 - lower_order_mass)

    def probability(self, ngram: tuple[str, ...]) -> float:
        if not ngram:
            return 1
        return self.seen(ngram[:-1]).get(ngram[-1]) or self.weight(
            ngram[:-1]
        ) * self.probability(ngram[1:])

    def score(self, text: str) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def collect_scores(scores_df) -> dict[int, float]:
    return {doc_id: row["score"] for doc_id, row in collect_by_id(scores_df).items()}


def test_reference_distributions_sum_to_one():
    reference = ReferenceKatzModel([text for _, text in ROWS[:220]], 3)
    words = [*reference.followers[()], "<any other>"]
    for context in [*reference.followers, ("never", "seen")]:
        assert sum(
            reference.probability((*context, word)) for word in words
        ) == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(parcels, "SHARD_RECORDS", 10_000)
    texts = deduplicate_texts(ROWS)
    reference = ReferenceKatzModel(
        [text for doc_id, text in texts.items() if doc_id % 3], order
    )
    corpus = encode_corpus(documents(spark, ROWS), training=F.col("doc_id") % 3 != 0)
    expected = {doc_id: reference.score(text) for doc_id, text in texts.items()}
    assert collect_scores(
        score_corpus(fit_katz(corpus, order=order), corpus)
    ) == pytest.approx(expected, rel=1e-9)


def test_small_model_scores_much_larger_corpus(spark, monkeypatch):
    monkeypatch.setattr(parcels, "SHARD_RECORDS", 10_000)
    model = fit_katz(encode_corpus(documents(spark, ROWS[:50])))
    reference = ReferenceKatzModel([text for _, text in ROWS[:50]], 2)
    actual = collect_scores(
        score_corpus(
            model, encode_corpus(documents(spark, ROWS), vocabulary=model.vocabulary)
        )
    )
    assert actual == pytest.approx(
        {
            doc_id: reference.score(text)
            for doc_id, text in deduplicate_texts(ROWS).items()
        },
        rel=1e-9,
    )


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    corpus = encode_corpus(documents(spark, ROWS[:5]), training=F.lit(False))
    assert collect_scores(score_corpus(fit_katz(corpus), corpus)) == dict.fromkeys(
        range(5), 0.0
    )


def test_total_discount_equals_good_turing_unseen_mass():
    counts_of_counts = {1: 10_000, 2: 2_000, 3: 800, 4: 400, 5: 250, 6: 170}
    discounts = Discounts.good_turing(counts_of_counts, 5).taken
    assert discounts[1] == pytest.approx(1 - (0.4 - 0.102) / (1 - 0.102))
    assert sum(
        discounts[count] * num_ngrams for count, num_ngrams in counts_of_counts.items()
    ) == pytest.approx(counts_of_counts[1])


def test_query_fits_on_training_fold_only(spark, sample_dir):
    texts = deduplicate_texts(load_sample_rows(sample_dir))
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    reference = ReferenceKatzModel(
        [text for doc_id, text in texts.items() if not held_out[doc_id]], 2
    )
    unigram_counts = reference.followers[()]
    total = reference.followers[()].total()
    actual = collect_by_id(queries.lm_scoring(spark, sample_dir))
    for doc_id, text in texts.items():
        counts = [unigram_counts[ngram[-1]] for ngram in reference.grams(text)]
        baseline_score = sum(
            math.log10((count + 1) / (total + len(unigram_counts) + 1))
            for count in counts
        )
        expected = [
            doc_id,
            held_out[doc_id],
            len(counts),
            np.count_nonzero(counts),
            total,
            baseline_score,
            reference.score(text),
        ]
        assert list(actual[doc_id].values())[:7] == pytest.approx(expected, rel=1e-9)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.tuples(st.integers(0, 2**63 - 1), st.integers(0, 300)))))
def test_varint_encoding_round_trips(groups):
    records = (
        np.array([record for group in groups for record in group], np.int64)
        .reshape(-1, 2)
        .T
    )
    offsets = np.cumsum([0, *map(len, groups)])
    decoded, decoded_offsets = parcels.decode_varints(
        parcels.encode_varints(records, offsets), 2
    )
    assert (decoded.tolist(), decoded_offsets.tolist()) == (
        records.tolist(),
        offsets.tolist(),
    )

"""An n-gram language model with Katz backoff and Good-Turing discounts (Katz, 1987).

A word w observed c times after a context h has probability d(c) * c / c(h). The probability mass reserved by the
discounts d is redistributed to unseen words, in proportion to their probability given h', which is h without its
first word:

    P(w | h) = weight(h) * P(w | h')
    weight(h) = reserved_mass(h) / (1 - sum of P(v | h') over the words v observed after h)

Each distribution therefore sums to exactly 1. At the unigram level, the reserved mass goes to the unknown word. Rare
n-grams are not pruned, and the tables are never collected or broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import lengths_to_bounds
from tillbook.llm.corpus import materialize
from tillbook.llm.ngram_tables import NgramTable, map_parts, decode_lookup_responses
from tillbook.llm.parcels import (
    MESSAGE_SCHEMA,
    KeyGroups,
    group_responses_by_part,
    get_shard_count,
    decode_varints,
)
from tillbook.llm.word_ids import FIRST_WORD, EncodedCorpus, CorpusPart
from tillbook.sources.scratch import discard

# Word ids below this threshold cover most of any text, so they use a direct array lookup instead of a binary search.
_COMMON_IDS = 2**16


@dataclass(frozen=True)
class Discounts:
    """Discount amounts: ``taken[c]`` is subtracted from count c. The last entry is 0 and covers all larger counts."""

    taken: np.ndarray

    @classmethod
    def good_turing(
        cls, counts_of_counts: Mapping[int, int], max_discounted: int
    ) -> Discounts:
        """Estimate Katz discounts from the number of distinct n-grams with each count.

        If ``counts_of_counts`` is too irregular to give discount ratios between 0 and 1, the cutoff is lowered. If
        even a cutoff of 2 fails, as in a tiny corpus, fall back to halving counts of 1.
        """
        for cutoff in range(max_discounted, 1, -1):
            mass = np.array(
                [
                    count * counts_of_counts.get(count, 0)
                    for count in range(1, cutoff + 2)
                ],
                float,
            )
            if mass.all() and mass[-1] < mass[0]:
                ratios = (mass[1:] / mass[:-1] - mass[-1] / mass[0]) / (
                    1 - mass[-1] / mass[0]
                )
                if ((ratios > 0) & (ratios < 1)).all():
                    return cls(
                        np.array([0, *(np.arange(1, cutoff + 1) * (1 - ratios)), 0])
                    )
        return cls(np.array([0, 0.5, 0]))

    def freed(self, counts: np.ndarray) -> np.ndarray:
        """Return the amount to subtract from each count."""
        return self.taken.take(counts, mode="clip")


class Unigrams:
    """Unigram counts and probabilities by word id.

    Ids are frequency ranks, so only the first id of each distinct count is stored. N tokens have fewer than sqrt(2N)
    distinct counts, which keeps this object small enough to ship to every task.
    """

    def __init__(self, vocabulary: DataFrame, max_discounted: int):
        histogram = (
            vocabulary.groupBy("count").agg(F.count("*").alias("kinds")).toArrow()
        )
        counts, n_words = (
            column.to_numpy()
            for column in histogram.sort_by([("count", "descending")]).columns
        )
        self.tokens = int(counts @ n_words)
        self.words = int(n_words.sum())
        is_rare = counts <= max_discounted + 1
        discounts = Discounts.good_turing(
            dict(zip(counts[is_rare], n_words[is_rare])), max_discounted
        ).freed(counts)
        denominator, unknown_prob = _reserve_backoff_mass(
            self.tokens, discounts @ n_words
        )
        self._first_ids = FIRST_WORD + lengths_to_bounds(n_words)[:-1]
        self._common_steps = np.searchsorted(
            self._first_ids, np.arange(_COMMON_IDS), "right"
        ).astype(np.int32)
        self._counts = np.append(0, counts)
        self._probabilities = np.append(
            unknown_prob, (counts - discounts) / denominator
        )

    def count(self, ids: np.ndarray) -> np.ndarray:
        """Return each word's count in the training documents."""
        return self._counts.take(self._steps(ids))

    def probability(self, ids: np.ndarray) -> np.ndarray:
        """Return each word's discounted probability."""
        return self._probabilities.take(self._steps(ids))

    def _steps(self, ids: np.ndarray) -> np.ndarray:
        buckets = self._common_steps.take(ids, mode="clip")
        rare_indices = np.flatnonzero(ids >= _COMMON_IDS)
        buckets[rare_indices] = np.searchsorted(
            self._first_ids, ids[rare_indices], "right"
        )
        return buckets


@dataclass(frozen=True)
class NgramLevel:
    """The tables for one order above 1: n-gram ``counts``, and denominators and backoff weights in ``contexts``."""

    discounts: Discounts
    counts: NgramTable
    contexts: NgramTable


@dataclass(frozen=True)
class KatzModel:
    """A fitted model. ``levels`` holds orders 2 and above, whose tables are stored in the checkpoint directory."""

    vocabulary: DataFrame
    unigrams: Unigrams
    levels: tuple[NgramLevel, ...] = ()

    def tables(self) -> list[DataFrame]:
        """Return all materialized tables, to be discarded when the model is no longer needed."""
        return [
            self.vocabulary,
            *(
                table.rows
                for level in self.levels
                for table in (level.counts, level.contexts)
            ),
        ]


def fit_katz(
    corpus: EncodedCorpus, *, order: int = 2, max_discounted: int = 5
) -> KatzModel:
    """Fit a model of any ``order`` to all training documents. Counts above ``max_discounted`` are not discounted.

    With no training documents, every token maps to the unknown word and has probability 1.
    """
    model = KatzModel(corpus.vocabulary, Unigrams(corpus.vocabulary, max_discounted))
    for n in range(2, order + 1):
        counts = _count_ngrams(corpus, n)
        discounts = Discounts.good_turing(
            _get_counts_of_counts(counts, max_discounted + 1), max_discounted
        )
        level = NgramLevel(
            discounts,
            counts,
            _compute_backoff_weights(model, counts, discounts, corpus.tokens),
        )
        model = replace(model, levels=(*model.levels, level))
    return model


def score_corpus(model: KatzModel, corpus: EncodedCorpus) -> DataFrame:
    """Score each document of a corpus that was encoded with the model's vocabulary.

    Returns ``doc_id``, ``n_tokens`` (including the end token), ``n_known`` (tokens seen in training), ``score``
    (log10 probability), per-token ``perplexity``, and a baseline ``unigram_score`` (log10 probability under a unigram
    model with add-one smoothing).
    """
    order = len(model.levels) + 1
    unigrams = model.unigrams

    def score_part(row: pa.RecordBatch, probabilities: np.ndarray) -> pa.RecordBatch:
        part = CorpusPart.read(row)
        doc_starts = lengths_to_bounds(part.lengths)[:-1]
        counts = unigrams.count(part.ids)
        smoothed_probs = (counts + 1) / (unigrams.tokens + unigrams.words + 1)
        return pa.record_batch(
            {
                "doc_id": part.doc_ids,
                "n_tokens": part.lengths,
                "n_known": np.add.reduceat(counts > 0, doc_starts, dtype=np.int64),
                "unigram_score": np.add.reduceat(np.log10(smoothed_probs), doc_starts),
                "score": np.add.reduceat(np.log10(probabilities), doc_starts),
            }
        )

    schema = (
        "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
    )
    with _lookup_ngrams(
        model,
        corpus.parts,
        lambda row: CorpusPart.read(row).grams(order),
        corpus.tokens,
    ) as evaluate:
        scores = materialize(evaluate(score_part, schema))
    return scores.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def _reserve_backoff_mass(
    totals: np.ndarray, discount_totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's denominator and backoff mass, adding a pseudocount of 1 if nothing was discounted."""
    pseudocounts = discount_totals == 0
    return totals + pseudocounts, (discount_totals + pseudocounts) / (
        totals + pseudocounts
    )


def _count_ngrams(corpus: EncodedCorpus, order: int) -> NgramTable:
    n_shards = get_shard_count(corpus.tokens)

    def count_part(row: pa.RecordBatch) -> pa.RecordBatch:
        part = CorpusPart.read(row)
        groups = KeyGroups(
            part.grams(order).compress(np.repeat(part.training, part.lengths), axis=1)
        )
        return groups.send(part.doc_ids[0], n_shards, groups.sizes)

    messages = map_parts(corpus.parts, count_part, MESSAGE_SCHEMA)
    return NgramTable.build(
        messages, n_shards, (order, 1, 1), lambda groups, counts: [groups.sum(counts)]
    )


def _get_counts_of_counts(table: NgramTable, max_count: int) -> dict[int, int]:
    """Return the number of distinct n-grams with each count, up to ``max_count``."""
    n_fields = table.key_fields + 1

    def build_histogram(shard: pa.RecordBatch) -> pa.RecordBatch:
        counts = decode_varints(shard["data"], n_fields)[0][-1]
        histogram = np.bincount(counts[counts <= max_count])
        return pa.record_batch({"count": np.arange(len(histogram)), "kinds": histogram})

    return dict(
        map_parts(table.rows, build_histogram, "count long, kinds long")
        .groupBy("count")
        .sum("kinds")
        .collect()
    )


def _compute_backoff_weights(
    lower_model: KatzModel, table: NgramTable, discounts: Discounts, tokens: int
) -> NgramTable:
    """Compute each context's denominator and backoff weight, given the lower-order model.

    Floats are bit-cast to int64 for shuffling and storage.
    """
    order, n_shards = table.key_fields, table.shards

    def decode_shard(shard: pa.RecordBatch) -> np.ndarray:
        return decode_varints(shard["data"], order + 1)[0]

    def sum_by_context(
        shard: pa.RecordBatch, lower_probs: np.ndarray
    ) -> pa.RecordBatch:
        records = decode_shard(shard)
        contexts = KeyGroups(records[: order - 1])
        counts = records[-1]
        sums = (
            contexts.sum(values).view(np.int64)
            for values in (counts, discounts.freed(counts), lower_probs)
        )
        return contexts.send(shard["part"][0].as_py(), n_shards, *sums)

    def compute_weights(
        contexts: KeyGroups,
        totals: np.ndarray,
        discount_totals: np.ndarray,
        seen_mass: np.ndarray,
    ) -> list[np.ndarray]:
        denominators, backoff_mass = _reserve_backoff_mass(
            contexts.sum(totals), contexts.sum(discount_totals.view(float))
        )
        return [
            denominators,
            (backoff_mass / (1 - contexts.sum(seen_mass.view(float)))).view(np.int64),
        ]

    with _lookup_ngrams(
        lower_model, table.rows, lambda shard: decode_shard(shard)[1:order], tokens
    ) as evaluate:
        return NgramTable.build(
            evaluate(sum_by_context, MESSAGE_SCHEMA),
            n_shards,
            (order - 1, 3, 2),
            compute_weights,
        )


@contextmanager
def _lookup_ngrams(
    model: KatzModel,
    parts: DataFrame,
    grams_of: Callable[[pa.RecordBatch], np.ndarray],
    tokens: int,
) -> Iterator[Callable[[Callable, str], DataFrame]]:
    """Look up counts and context statistics for the n-grams that ``grams_of`` extracts from each part.

    Yields a function that maps a callback over the parts, passing it each part and its n-gram probabilities. The
    lookup results are discarded when the ``with`` block exits.
    """
    unigrams = model.unigrams
    discounts = {n: level.discounts for n, level in enumerate(model.levels, 2)}

    def make_key_func(
        start: int, stop: int | None
    ) -> Callable[[pa.RecordBatch], np.ndarray]:
        return lambda row: grams_of(row)[start:stop]

    responses = {}
    for n, level in enumerate(model.levels, 2):
        responses[f"counts_{n}"] = level.counts.look_up(
            parts, make_key_func(-n, None), tokens
        )
        responses[f"contexts_{n}"] = level.contexts.look_up(
            parts, make_key_func(-n, -1), tokens
        )
    for name, messages in responses.items():
        parts = parts.join(group_responses_by_part(messages, name), "part")

    def compute_probs(row: pa.RecordBatch, ngrams: np.ndarray) -> np.ndarray:
        n = len(ngrams)
        if n == 1:
            return unigrams.probability(ngrams[0])
        (counts,) = decode_lookup_responses(row[f"counts_{n}"], ngrams, 1)
        denominators, weights = decode_lookup_responses(
            row[f"contexts_{n}"], ngrams[:-1], 2
        )
        backoff_probs = np.where(
            denominators > 0, weights.view(float), 1
        ) * compute_probs(row, ngrams[1:])
        return np.divide(
            counts - discounts[n].freed(counts),
            denominators,
            out=backoff_probs,
            where=counts > 0,
        )

    try:
        yield lambda func, schema: map_parts(
            parts, lambda row: func(row, compute_probs(row, grams_of(row))), schema
        )
    finally:
        discard(*responses.values())

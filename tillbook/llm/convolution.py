"""A small convolutional text classifier (Kim, EMNLP 2014) over hashed word embeddings, in NumPy."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from numpy.random import Generator

from tillbook.llm.arrays import lengths_to_bounds, concat_ranges, run_start_mask

_NOISY_OR_ITERATIONS = 20


@dataclass(frozen=True)
class TrainingConfig:
    """Model architecture and training hyperparameters."""

    dimensions: int = 12
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 12
    steps: int = 600
    batch_size: int = 24
    weight_rate: float = 0.004
    bias_rate: float = 0.02
    embedding_rate: float = 0.003
    word_dropout: float = 0.2
    min_documents: int = 2
    seed: int = 0


@dataclass
class ConvolutionalClassifier:
    """A text CNN with embeddings, filters of several widths, ReLU, global max pooling and a logistic output.

    Row i + 1 of ``embeddings`` corresponds to hash bucket ``buckets[i]``. Row 0 is all zeros and is used for padding
    and out-of-vocabulary buckets. Narrower filters are zero-padded to the maximum width.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def predict(self, buckets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each text's probability of label 1, given the concatenated word buckets and the words per text."""
        token_ids, bounds = self._padded(self._rows(buckets), lengths)
        pooled = np.maximum.reduceat(
            self.filters @ self._windows(self.embeddings[token_ids]).T,
            bounds[:-1],
            axis=1,
        )
        return self._probability(np.maximum(pooled.T + self.filter_bias, 0))

    @classmethod
    def fit(
        cls, texts: Sequence[np.ndarray], labels: np.ndarray, config: TrainingConfig
    ) -> ConvolutionalClassifier:
        """Minimise the log loss on texts of word buckets, using Adam for the weights and SGD for the embeddings."""
        rng = np.random.default_rng(config.seed)
        buckets, evidence, loo_correction = _fit_noisy_or(
            texts, labels, config.min_documents
        )
        model, filter_mask = cls._initial(buckets, evidence, labels, config, rng)
        loo_correction = np.pad(loo_correction, ((0, 0), (1, 0))).astype(np.float32)
        texts = [model._rows(text).astype(np.int32) for text in texts]
        weights = [model.filters, model.filter_bias, model.output, model.output_bias]
        learning_rates = [
            config.weight_rate,
            config.weight_rate,
            config.weight_rate,
            config.bias_rate,
        ]
        exp_avgs, exp_avg_sqs = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        for step in range(1, config.steps + 1 if texts else 0):
            batch = rng.integers(len(texts), size=config.batch_size)
            token_ids = np.concatenate([texts[index] for index in batch])
            token_ids[rng.random(len(token_ids)) < config.word_dropout] = 0
            lengths = np.array([len(texts[index]) for index in batch])
            grads, pooled_ids, embedding_grads = model.gradients(
                token_ids, lengths, labels[batch], loo_correction
            )

            lr_decay = 1 - (step - 1) / config.steps
            for weight, lr, grad, exp_avg, exp_avg_sq in zip(
                weights, learning_rates, grads, exp_avgs, exp_avg_sqs
            ):
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
                update = (
                    exp_avg
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
                )
                weight -= lr_decay * lr * update
            np.subtract.at(
                model.embeddings,
                pooled_ids,
                lr_decay * config.embedding_rate * embedding_grads,
            )
            model.filters *= filter_mask
            model.embeddings[0] = 0
        return model

    @classmethod
    def _initial(
        cls,
        buckets: np.ndarray,
        evidence: np.ndarray,
        labels: np.ndarray,
        config: TrainingConfig,
        rng: Generator,
    ) -> tuple[ConvolutionalClassifier, np.ndarray]:
        """Return an untrained model and the mask that restricts each filter to its width.

        One dimension of each embedding is initialised to the word's evidence for label 1, and each filter initially
        responds to one dimension, so that evidence from several predictive words accumulates. With purely random
        initialisation, the model would just memorise a few dozen positive examples.
        """
        embeddings = np.zeros((len(buckets) + 1, config.dimensions), np.float32)
        token_ids = np.arange(1, len(embeddings))
        embeddings[token_ids, token_ids % config.dimensions] = evidence

        widths = np.repeat(config.widths, config.filters_per_width)
        mask = (
            np.arange(widths.max() * config.dimensions)
            < widths[:, None] * config.dimensions
        )
        filters = rng.normal(0, 0.02, mask.shape).astype(np.float32)
        filters += (
            np.arange(mask.shape[1]) - np.arange(len(widths))[:, None]
        ) % config.dimensions == 0
        filter_bias = np.zeros(len(widths))
        prior_log_odds = np.log(
            [(labels.sum() + 0.5) / (len(labels) - labels.sum() + 4.5)]
        )
        return (
            cls(
                buckets,
                embeddings,
                filters * mask,
                filter_bias,
                np.ones(len(widths)),
                prior_log_odds,
            ),
            mask,
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.buckets)

    @property
    def _width(self) -> int:
        return self.filters.shape[1] // self.embeddings.shape[1]

    def _rows(self, buckets: np.ndarray) -> np.ndarray:
        return self._index.get_indexer(buckets) + 1

    def _padded(
        self, token_ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad the texts so that no window spans two of them. Return the padded ids and each text's window bounds."""
        bounds = lengths_to_bounds(lengths + self._width)
        padded_ids = np.zeros(bounds[-1] + self._width - 1, np.int32)
        padded_ids[concat_ranges(bounds[:-1] + self._width, lengths)] = token_ids
        return padded_ids, bounds

    def _windows(self, vectors: np.ndarray) -> np.ndarray:
        """Return the concatenated embeddings in each sliding window of the maximum filter width."""
        return sliding_window_view(vectors.ravel(), self.filters.shape[1])[
            :: vectors.shape[1]
        ].copy()

    def _probability(self, features: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(features @ self.output + self.output_bias)))

    def gradients(
        self,
        token_ids: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        loo_correction: np.ndarray,
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute the mean log loss gradients for the weights and for the embedding rows selected by max pooling."""
        padded_ids, bounds = self._padded(token_ids, lengths)
        vectors = self.embeddings[padded_ids]
        label_by_pos = np.repeat(labels.astype(int), np.diff(bounds))
        id_by_pos = padded_ids[: bounds[-1]]
        vectors[np.arange(bounds[-1]), id_by_pos % vectors.shape[1]] -= loo_correction[
            label_by_pos, id_by_pos
        ]
        windows = self._windows(vectors)
        responses = self.filters @ windows.T
        max_positions = np.array(
            [
                start + responses[:, start:end].argmax(axis=1)
                for start, end in pairwise(bounds)
            ]
        )
        features = np.maximum(
            responses[np.arange(len(responses)), max_positions] + self.filter_bias, 0
        )

        logit_grads = (self._probability(features) - labels) / len(labels)
        response_grads = logit_grads[:, None] * self.output * (features > 0)
        grads = [
            np.einsum("tf,tfw->fw", response_grads, windows[max_positions]),
            response_grads.sum(axis=0),
            logit_grads @ features,
            logit_grads.sum(keepdims=True),
        ]
        pooled_ids = padded_ids[
            max_positions[:, :, None] + np.arange(self._width)
        ].ravel()
        return (
            grads,
            pooled_ids,
            (response_grads[:, :, None] * self.filters).reshape(len(pooled_ids), -1),
        )


def _fit_noisy_or(
    texts: Sequence[np.ndarray], labels: np.ndarray, min_documents: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the buckets found in at least ``min_documents`` texts, and their evidence for label 1, from 0 to 1.

    Evidence is the probability of causing the label in a noisy-OR model, fitted by expectation maximisation so that a
    word gets no credit for co-occurring words. It is shrunk where, given the vocabulary size, the association could
    be due to chance. The third result is the leave-one-out (LOO) correction: the evidence contributed by a single
    text of label 0, and by one of label 1. Training subtracts it, so that each example resembles unseen text.
    """
    unique_buckets = [
        sorted_buckets[run_start_mask(sorted_buckets)]
        for sorted_buckets in map(np.sort, texts)
    ]
    doc_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(doc) for doc in unique_buckets]
    )
    codes, buckets = pd.factorize(
        np.concatenate([np.zeros(0, np.uint32), *unique_buckets])
    )
    doc_freq, is_positive = np.bincount(codes), labels[doc_indices]
    base_rate = (is_positive.sum() + 1) / (len(is_positive) + 2)
    is_frequent = doc_freq >= min_documents
    doc_indices = doc_indices[is_positive & is_frequent[codes]]
    codes = codes[is_positive & is_frequent[codes]]
    pos_freq = np.bincount(codes, minlength=len(buckets))

    cause_prob = 0.01 * (pos_freq / (doc_freq + 5)) ** 4
    for _ in range(_NOISY_OR_ITERATIONS):
        doc_prob = 1 - 0.99 * np.exp(
            np.bincount(doc_indices, np.log1p(-cause_prob[codes]))
        )
        cause_prob = (
            cause_prob
            * np.bincount(codes, 1 / doc_prob[doc_indices], len(buckets))
            / (doc_freq + 1)
        )

    def compute_evidence(pos_freq: np.ndarray, doc_freq: np.ndarray) -> np.ndarray:
        pos_rate = np.clip(pos_freq / np.maximum(doc_freq, 1), base_rate, 1 - 1e-9)
        llr = pos_freq * np.log(pos_rate / base_rate) + (doc_freq - pos_freq) * np.log(
            (1 - pos_rate) / (1 - base_rate)
        )
        return (
            cause_prob[is_frequent] * llr**2 / (llr**2 + np.log(len(doc_freq) + 2) ** 2)
        )

    pos_freq, doc_freq = pos_freq[is_frequent], doc_freq[is_frequent]
    scores = compute_evidence(pos_freq, doc_freq)
    return (
        buckets[is_frequent],
        scores,
        np.array(
            [scores - compute_evidence(pos_freq - y, doc_freq - 1) for y in (0, 1)]
        ),
    )

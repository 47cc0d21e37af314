"""Encode documents as token ids."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillbook.llm.arrays import (
    lengths_to_bounds,
    from_byte_buffer,
    split_batches,
    concat_ranges,
    split_words,
)
from tillbook.llm.corpus import get_document_texts
from tillbook.llm.vocabularies import broadcast_vocabulary
from tillbook.sources.shipping import ship_package

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Each Python worker caches token ids for up to this many bytes of distinct words.
MAX_CACHE_BYTES = 14_000_000

_CHUNK_BYTES = 8_000_000
_WORDS_PER_CALL = 2_000
_PROBE_TEXT = " It's  one\ttext,\r\nin 12 Épées. \n"


def tokenize(
    documents: DataFrame, *, tokenizer_path: str | None = None, end_id: int = 1
) -> DataFrame:
    """Return each ``doc_id`` with its token ``ids`` (packed bytes, ending in ``end_id``) and ``doc_tokens`` count.

    ``tokenizer_path`` points to a Hugging Face ``tokenizers`` file; no special tokens are added. Null or empty text
    yields only ``end_id``. Rows that share an id count as one document, and rows with a null id are dropped.
    """
    ship_package(documents.sparkSession)
    definition = broadcast_vocabulary(
        documents.sparkSession, tokenizer_path, "word_bpe_49k.json"
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition.value)
        for chunk in split_batches(batches, _CHUNK_BYTES):
            ids, bounds = encoder.encode(chunk["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            packed_ids = from_byte_buffer(ids.view(np.uint8), bounds * ID_TYPE.itemsize)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "doc_tokens": np.diff(bounds),
                    "ids": packed_ids,
                }
            )
            pa.default_memory_pool().release_unused()

    return get_document_texts(documents).mapInArrow(
        encode_batches, "doc_id long, doc_tokens long, ids binary"
    )


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word, provided the tokenizer discards whitespace between words."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._ids(_PROBE_TEXT) == [
            token for word in _PROBE_TEXT.split() for token in self._ids(word)
        ]
        self._words = pa.array([], pa.string())
        self._tokens = np.zeros(0, ID_TYPE)
        self._counts = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            ids_per_text = [
                np.array(self._ids(text), ID_TYPE) for text in texts.to_pylist()
            ]
            return np.concatenate(ids_per_text), lengths_to_bounds(
                [len(ids) for ids in ids_per_text]
            )

        words = split_words(texts.cast(pa.string()))
        cache_idx = (
            pc.index_in(words.vocabulary, self._words).fill_null(-1).to_numpy().copy()
        )
        cache_misses = np.flatnonzero(cache_idx < 0)
        cache_idx[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        tokens, counts = self._with_words(words.vocabulary.take(cache_misses))

        starts = lengths_to_bounds(counts)[cache_idx][words.codes]
        counts = counts[cache_idx][words.codes]
        return (
            tokens[concat_ranges(starts, counts)],
            lengths_to_bounds(counts)[lengths_to_bounds(words.counts)],
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _with_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word token counts for the cached words followed by ``words``.

        The new words are added to the cache only if it stays within ``MAX_CACHE_BYTES``.
        """
        tokens, counts = [self._tokens], [self._counts]
        for start in range(0, len(words), _WORDS_PER_CALL):
            word_batch = (
                words.slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = self._tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            tokens.append(np.array(encoded.ids, ID_TYPE))
            counts.append(
                np.bincount(
                    np.array(encoded.word_ids, np.int64), minlength=len(word_batch)
                )
            )
        tokens = np.concatenate(tokens)
        counts = np.concatenate(counts)
        if self._words.nbytes + words.nbytes <= MAX_CACHE_BYTES:
            self._words, self._tokens, self._counts = (
                pa.concat_arrays([self._words, words]),
                tokens,
                counts,
            )
        return tokens, counts


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    return _CachingEncoder(definition)

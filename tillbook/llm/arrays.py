"""NumPy and Arrow helpers shared by the operators' tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_BASE = 0x9E3779B97F4A7C15


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of several texts. ``codes`` index into ``vocabulary``; ``counts`` is words per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split non-null texts on ASCII whitespace and dictionary-encode the words."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(tokens.flatten())
    codes = encoded.indices.to_numpy()
    # Drop the empty tokens produced by leading or trailing whitespace.
    valid = codes != pc.index(encoded.dictionary, "").as_py()
    return EncodedWords(
        encoded.dictionary,
        codes[valid],
        np.diff(lengths_to_bounds(valid)[tokens.offsets.to_numpy()]),
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into even chunks with at most about ``target_bytes`` bytes of ``text``."""
    for batch in batches:
        bounds = lengths_to_bounds(pc.binary_length(batch["text"]).to_numpy())
        split_offsets = np.linspace(
            0, bounds[-1], bounds[-1] // target_bytes + 1, endpoint=False
        )
        for start, end in pairwise(
            np.unique([*np.searchsorted(bounds, split_offsets), len(batch)])
        ):
            yield batch.slice(start, end - start)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the offsets that delimit each string."""
    texts = texts.cast(pa.large_binary())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_byte_buffer(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets: the start of each segment, followed by the end of the last one."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that distributes unsigned 64-bit values uniformly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def rolling_hash(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash, modulo 2**64, of every window of ``width`` unsigned 64-bit symbols."""

    def combine_hashes(
        left: np.ndarray, left_width: int, right: np.ndarray, right_width: int
    ) -> np.ndarray:
        right = right[left_width:]
        return (
            left[: len(right)] * np.uint64(pow(_HASH_BASE, right_width, 2**64)) + right
        )

    if width == 1:
        return symbols
    if width % 2:
        return combine_hashes(rolling_hash(symbols, width - 1), width - 1, symbols, 1)
    half_hashes = rolling_hash(symbols, width // 2)
    return combine_hashes(half_hashes, width // 2, half_hashes, width // 2)

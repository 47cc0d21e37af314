"""Suffix sorting by prefix-free parsing (Boucher et al., 2019), for a shard of highly repetitive texts.

A trigger is a short byte sequence whose rolling hash is below a threshold. Texts are split into phrases that run from
one trigger to the next, inclusive. No phrase suffix longer than a trigger can be a proper prefix of another, so text
suffixes are ordered by their phrase suffix, with ties broken by the phrases that follow. Only the dictionary (distinct
phrases) and the parse (sequence of phrase ids) need sorting, and both are small for repetitive input.
"""

from __future__ import annotations

import numpy as np

from tillbook.llm.arrays import (
    lengths_to_bounds,
    from_byte_buffer,
    concat_ranges,
    to_byte_buffer,
    rolling_hash,
    run_start_mask,
    splitmix64,
)

TRIGGER_BYTES = 4
MEAN_PHRASE_BYTES = 16

_BYTE_HASHES = splitmix64(np.arange(1, 257, dtype=np.uint64))


def hash_bytes(data: np.ndarray, width: int) -> np.ndarray:
    """Return the rolling hash of every window of ``width`` bytes."""
    return rolling_hash(_BYTE_HASHES.take(data), width)


def sort_suffixes(
    data: np.ndarray, bounds: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Sort ``positions`` by the suffix running from each position to the end of its text. Texts must be non-empty."""
    is_phrase_start = np.zeros(len(data), bool)
    is_trigger = hash_bytes(data, TRIGGER_BYTES) < np.uint64(2**64 // MEAN_PHRASE_BYTES)
    is_phrase_start[: len(is_trigger)] = is_trigger
    for offset in range(1, TRIGGER_BYTES):
        is_phrase_start[np.maximum(bounds[1:] - offset, 0)] = False
    is_phrase_start[bounds[:-1]] = True

    starts = np.flatnonzero(is_phrase_start)
    parse_bounds = np.searchsorted(starts, bounds)
    last_phrase_idx = parse_bounds[1:] - 1
    lengths = np.diff(starts, append=len(data)) + TRIGGER_BYTES
    lengths[last_phrase_idx] -= TRIGGER_BYTES
    phrases = from_byte_buffer(
        data[concat_ranges(starts, lengths)], lengths_to_bounds(lengths)
    ).dictionary_encode()

    dictionary, entry_bounds = to_byte_buffer(phrases.dictionary)
    dictionary_ranks = suffix_ranks(dictionary, entry_bounds)
    entry_starts = entry_bounds[phrases.indices.to_numpy()]
    next_parse_ranks = np.append(
        suffix_ranks(dictionary_ranks[entry_starts], parse_bounds)[1:], 0
    )
    next_parse_ranks[last_phrase_idx] = 0

    phrase_idx = np.cumsum(is_phrase_start)[positions] - 1
    phrase_suffix_ranks = dictionary_ranks[
        entry_starts[phrase_idx] + positions - starts[phrase_idx]
    ]
    return positions[
        np.argsort(
            phrase_suffix_ranks * (len(starts) + 1) + next_parse_ranks[phrase_idx]
        )
    ]


def suffix_ranks(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of multiple strings by prefix doubling.

    Ranks start at 1, and equal suffixes share a rank.
    """
    size = len(symbols)
    suffix_lengths = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(size)

    # Pack as many symbols as fit into each initial sort key, zero-padding past the end of the string.
    symbol_bits = (int(symbols.max()) + 1).bit_length()
    prefix_length = 63 // symbol_bits
    padded = np.append(symbols.astype(np.int64) + 1, np.zeros(prefix_length, np.int64))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]
    keys &= -1 << symbol_bits * np.maximum(prefix_length - suffix_lengths, 0)

    ranks = np.ones(size, np.int64)
    active = np.arange(size)
    ordinal_ranks = active + 1
    while len(active):
        order = np.argsort(keys)
        active = active[order]
        is_group_start = run_start_mask(keys[order])
        new_ranks = np.maximum.accumulate(ordinal_ranks * is_group_start)
        ranks[active] = new_ranks
        active_lengths = suffix_lengths[active]
        tied_idx = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
            & (active_lengths >= prefix_length)
        )
        active = active[tied_idx]
        ordinal_ranks = ordinal_ranks[tied_idx]
        keys = new_ranks[tied_idx] * (size + 1) + ranks.take(
            active + prefix_length, mode="clip"
        ) * (active_lengths[tied_idx] > prefix_length)
        prefix_length *= 2
    return ranks

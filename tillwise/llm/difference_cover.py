"""Suffix array construction for one shard, using the difference cover {1, 2} modulo 3 (DC3).

The algorithm is that of Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction"
(2006), terminated early once the suffixes are sorted to the prefix length the caller compares.
"""

import math

import numpy as np


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of byte array ``data``, sorted by their first ``depth`` bytes."""
    return _sort_suffixes(data.astype(np.int16) + 1, depth)


def _sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    size = len(symbols)
    text = np.pad(symbols, (0, 3))
    if depth <= 3 or size <= 3:
        return _argsort(
            _encode_triples(text[:size], text[1 : size + 1], text[2 : size + 2])
        )
    sample = _sort_sample_suffixes(text, size, depth)
    return _merge_nonsample_suffixes(text, size, sample)


def _sort_sample_suffixes(text: np.ndarray, size: int, depth: int) -> np.ndarray:
    """Sort the suffixes at 1 and 2 modulo 3 by first triple, recursing on ranks to break ties."""
    # Class 1 includes the end position so that its last triple separates it from class 2.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    order, ranks = _sort_and_rank(
        _encode_triples(text[sample], text[1:][sample], text[2:][sample])
    )
    if ranks.max() < len(sample):
        order = _sort_suffixes(ranks, math.ceil(depth / 3))
    sorted_sample = sample[order]
    return sorted_sample[sorted_sample < size]


def _merge_nonsample_suffixes(
    text: np.ndarray, size: int, sample: np.ndarray
) -> np.ndarray:
    """Merge in the suffixes at 0 modulo 3, using the sample ranks one or two positions ahead."""
    ranks = np.zeros(size + 3, np.int32)
    ranks[sample] = np.arange(1, len(sample) + 1, dtype=np.int32)
    pair_keys = _encode_pairs(text[:size], ranks[1 : size + 1])
    triple_keys = _encode_triples(text[:size], text[1 : size + 1], ranks[2 : size + 2])

    nonsample = 3 * _argsort(pair_keys[::3])
    # Re-sorting each residue class's keys is faster than gathering them in sample order.
    insertion_points = np.searchsorted(np.sort(pair_keys[1::3]), pair_keys[nonsample])
    insertion_points += np.searchsorted(
        np.sort(triple_keys[2::3]), triple_keys[nonsample]
    )
    # Suffixes that tie at the full depth are unordered, so insertion points may not be monotonic.
    positions = np.maximum.accumulate(insertion_points) + np.arange(len(nonsample))

    merged = np.empty(size, np.int64)
    is_sampled = np.ones(size, bool)
    is_sampled[positions] = False
    merged[positions], merged[np.flatnonzero(is_sampled)] = nonsample, sample
    return merged


def _encode_triples(
    first: np.ndarray, second: np.ndarray, third: np.ndarray
) -> np.ndarray:
    return _encode_pairs(_encode_pairs(first, second), third)


def _encode_pairs(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Pack each pair into one integer key, preserving lexicographic order."""
    shift = _max_bit_length(minor)
    if _max_bit_length(major) + shift > 63:
        _, major = _sort_and_rank(major)
    keys = np.left_shift(major, shift, dtype=np.int64)
    keys |= minor
    return keys


def _sort_and_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of ``keys`` and each key's 1-based dense rank."""
    order = _argsort(keys)
    sorted_keys = keys[order]
    ranks = np.ones(len(keys), np.int32)
    ranks[order[1:]] = 1 + np.cumsum(
        sorted_keys[1:] != sorted_keys[:-1], dtype=np.int32
    )
    return order, ranks


def _argsort(keys: np.ndarray) -> np.ndarray:
    index_bits = len(keys).bit_length()
    if _max_bit_length(keys) + index_bits > 63:
        return np.argsort(keys)
    # Sorting keys with their index packed into the low bits is much faster than np.argsort.
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()

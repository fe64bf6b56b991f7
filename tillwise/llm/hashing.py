"""Fast 64-bit hashes of array ranges, used for partitioning and indexing but never for equality."""

import numpy as np

# The golden ratio's first 64 bits. The multiplier is odd, so it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(
        (seed + 1) * _BASE % (1 << 64)
    )
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def hash_bucket(values: np.ndarray, num_buckets: int, seed: int = 0) -> np.ndarray:
    """Hash integers uniformly into ``range(num_buckets)``."""
    return (splitmix64(values, seed) % np.uint64(num_buckets)).astype(np.int64)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a position-independent content hash for each range of ``values``."""
    prefix_sums, inverse_powers = _prefix_sums(values)
    return splitmix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the polynomial hash of every sliding window of ``window_size`` values."""
    prefix_sums, inverse_powers = _prefix_sums(values)
    num_windows = max(len(values) - window_size + 1, 0)
    return (prefix_sums[window_size:] - prefix_sums[:num_windows]) * inverse_powers[
        :num_windows
    ]


def _prefix_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(_powers(_BASE, len(values) + 1)[1:] * values, out=sums[1:])
    return sums, _powers(_INVERSE, len(values) + 1)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, out=factors)

"""Vectorized hash functions for NumPy arrays. All arithmetic wraps around at 64 bits."""

from __future__ import annotations

import numpy as np

# 2**64 divided by the golden ratio, and the two multipliers of SplitMix64's finalizer.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end of the data."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def block_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash the first ``size`` bytes (up to 8) of each ``sliding_uint64`` value. Only the high bits are well mixed."""
    return (
        values if size >= 8 else values & np.uint64(256**size - 1)
    ) * GOLDEN_RATIO_64


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)

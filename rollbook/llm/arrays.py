"""NumPy helpers that run on executors."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

_HASH_BATCH_SIZE = 1 << 15


def compute_start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given lengths (an exclusive prefix sum)."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - compute_start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Batch items into consecutive slices. A slice may exceed ``limit`` by less than the size of its last item."""
    starts = np.flatnonzero(np.diff(compute_start_offsets(sizes) // limit, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of bits, least significant bit first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64)


def majority_bits(hashes: np.ndarray) -> np.uint64:
    """Compute the SimHash of 64-bit feature hashes, keeping the bits set in more than half of them."""
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bit_counts += unpack_bits(hashes[start : start + _HASH_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return np.packbits(2 * bit_counts > len(hashes), bitorder="little").view(np.uint64)[
        0
    ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)

"""Find sliding windows of words whose SimHash is within a Hamming radius of an item of the same length.

Uses multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012). Fingerprints that differ in at most r
bits differ in at most r // 4 bits of one of their four 16-bit blocks. Each item is indexed under all values
within that distance of its blocks, so four lookups per window find every item within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from rollbook.llm.arrays import majority_bits, concat_ranges

_BLOCKS, _BLOCK_BITS = 4, 16
# For each of a window's four flag bytes, selects the bit of the corresponding block.
_BLOCK_FLAG_MASK = np.array([1, 2, 4, 8], np.uint8).view(np.uint32)[0]
_WINDOWS_AT_ONCE = 1 << 15


class WindowIndex(NamedTuple):
    """An inverted index of items, with slots keyed by (size index, block index, block value).

    ``flags`` is a bitmask of the blocks that have a slot for each size and value; it rejects most windows cheaply.
    """

    fingerprints: np.ndarray
    radius: int
    sizes: np.ndarray
    flags: np.ndarray
    slots: pd.Index
    slot_bounds: np.ndarray
    slot_items: np.ndarray

    @classmethod
    def of(cls, items: Sequence[np.ndarray], radius: int) -> WindowIndex:
        """Build an index from items, each given as a non-empty array of word hashes."""
        fingerprints = np.fromiter(map(majority_bits, items), np.uint64)
        sizes, size_idx = np.unique([len(item) for item in items], return_inverse=True)
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(1 << _BLOCK_BITS)) <= radius // _BLOCKS
        )
        item, block, mask_idx = np.indices(
            (len(items), _BLOCKS, len(flip_masks))
        ).reshape(3, -1)
        value = (
            fingerprints.view(np.uint16)[_BLOCKS * item + block] ^ flip_masks[mask_idx]
        )
        flags = np.zeros((len(sizes), 1 << _BLOCK_BITS), np.uint8)
        np.bitwise_or.at(flags, (size_idx[item], value), (1 << block).astype(np.uint8))
        slot = _encode_slot(size_idx[item], block, value)
        order = np.argsort(slot)
        slots, offsets = np.unique(slot[order], return_index=True)
        return cls(
            fingerprints,
            radius,
            sizes,
            flags,
            pd.Index(slots),
            np.append(offsets, len(slot)),
            item[order],
        )

    def near_windows(
        self, word_hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (window starts, item indices) within the radius; windows may extend past the input."""
        max_size = self.sizes[-1]
        padded = np.pad(word_hashes, (0, max_size))
        for offset in range(0, len(word_hashes), _WINDOWS_AT_ONCE):
            num_windows = min(_WINDOWS_AT_ONCE, len(word_hashes) - offset)
            start, item = self._search(
                padded[offset : offset + num_windows + max_size], num_windows
            )
            yield offset + start, item

    def _search(
        self, word_hashes: np.ndarray, num_windows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        candidate_starts, candidate_fingerprints = [], []
        for flags, fingerprints in zip(
            self.flags, _iter_window_fingerprints(word_hashes, num_windows, self.sizes)
        ):
            block_hits = (
                flags.take(fingerprints.view(np.uint16), mode="wrap").view(np.uint32)
                & _BLOCK_FLAG_MASK
            )
            candidate_starts.append(np.flatnonzero(block_hits != 0))
            candidate_fingerprints.append(fingerprints[candidate_starts[-1]])
        size_idx = np.repeat(
            np.arange(len(candidate_starts)),
            [len(starts) for starts in candidate_starts],
        )
        start = np.concatenate(candidate_starts)
        fingerprint = np.concatenate(candidate_fingerprints)

        values = fingerprint.view(np.uint16).reshape(-1, _BLOCKS)
        slot = self.slots.get_indexer(
            _encode_slot(size_idx[:, None], np.arange(_BLOCKS), values).ravel()
        )
        hits = np.flatnonzero(slot >= 0)
        begin = self.slot_bounds[slot[hits]]
        end = self.slot_bounds[slot[hits] + 1]
        window = np.repeat(hits // _BLOCKS, end - begin)
        item = self.slot_items[concat_ranges(begin, end - begin)]
        is_match = (
            np.bitwise_count(fingerprint[window] ^ self.fingerprints[item])
            <= self.radius
        )
        return np.divmod(
            np.unique(
                start[window[is_match]] * len(self.fingerprints) + item[is_match]
            ),
            len(self.fingerprints),
        )


def _encode_slot(
    size_idx: np.ndarray, block: np.ndarray, value: np.ndarray
) -> np.ndarray:
    return (size_idx * _BLOCKS + block) << _BLOCK_BITS | value


def _iter_window_fingerprints(
    word_hashes: np.ndarray, num_windows: int, sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the SimHashes of the first ``num_windows`` windows for each size. ``sizes`` must be ascending.

    Each window has a counter per bit position, equal to ``size // 2`` minus the number of set bits seen. The
    counters are stored as bit planes, so extending all windows by one word takes two operations per plane, and
    the sign plane is the fingerprint. Buffers are reused, so each array is valid only until the next iteration.
    """
    planes = list(
        np.zeros((int(sizes[-1] // 2 + 1).bit_length() + 1, num_windows), np.uint64)
    )
    carry, scratch = np.empty((2, num_windows), np.uint64)
    inverted = ~word_hashes
    previous_size = 0
    for size in sizes:
        for offset in range(previous_size, size):
            if offset % 2:
                delta = inverted[offset : offset + num_windows]
                for plane in planes[:-1]:
                    np.bitwise_and(plane, delta, out=scratch)
                    plane ^= delta
                    delta, carry, scratch = scratch, scratch, carry
            else:
                delta = word_hashes[offset : offset + num_windows]
                for plane in planes[:-1]:
                    plane ^= delta
                    delta = np.bitwise_and(plane, delta, out=carry)
            planes[-1] ^= delta
        previous_size = size
        yield planes[-1]

"""Find 64-bit fingerprints within a Hamming radius using bit-sliced comparison.

Fingerprints are transposed into bit planes: each machine word in plane n holds bit n of a block of 64
fingerprints, one per lane. A few bitwise operations then update all 64 Hamming distances in parallel.
"""

from __future__ import annotations

import numpy as np

from rollbook.llm.arrays import unpack_bits, slice_by_size, concat_ranges

_LANES = 64
_LOW_LANE_MASKS = np.array([(1 << count) - 1 for count in range(_LANES + 1)], np.uint64)
_BLOCK_BATCH_SIZE = 1 << 14


def find_spanning_edges(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return spanning forest edges connecting fingerprints that share a bucket and differ by at most ``radius`` bits.

    Buckets are contiguous segments of ``fingerprints``. Matches are merged incrementally, so there are fewer
    edges than fingerprints and a bucket of near-duplicates never emits all of its pairs.
    """
    planes = _to_bit_planes(fingerprints)
    unique_fingerprints, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(unique_fingerprints))

    # Each fingerprint probes the blocks containing the subsequent members of its bucket.
    next_pos = np.arange(len(fingerprints)) + 1
    bucket_end = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    block_counts = np.where(
        next_pos < bucket_end, (bucket_end - 1) // _LANES - next_pos // _LANES + 1, 0
    )
    for batch in slice_by_size(block_counts, _BLOCK_BATCH_SIZE):
        probe = np.repeat(np.arange(batch.start, batch.stop), block_counts[batch])
        block = concat_ranges(next_pos[batch] // _LANES, block_counts[batch])
        masks = _lane_mask_before(bucket_end[probe], block) & ~_lane_mask_before(
            next_pos[probe], block
        )
        comparison, lane = _find_matches_within_radius(
            planes, fingerprints[probe], block, masks, radius
        )
        roots = _merge_components(
            roots,
            node_ids[probe[comparison]],
            node_ids[_LANES * block[comparison] + lane],
        )

    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return unique_fingerprints[non_roots], unique_fingerprints[roots[non_roots]]


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    planes = [
        np.packbits((padded >> bit & 1).astype(bool), bitorder="little")
        for bit in range(64)
    ]
    return np.stack(planes).view(np.uint64)


def _lane_mask_before(position: np.ndarray, block: np.ndarray) -> np.ndarray:
    return _LOW_LANE_MASKS[np.clip(position - _LANES * block, 0, _LANES)]


def _find_matches_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the block lanes set in its mask; return each match's comparison index and lane."""
    # The counters are also bit-sliced, and are initialized to overflow exactly when the distance exceeds the radius.
    width = max(1, radius.bit_length())
    bias = (1 << width) - 1 - radius
    counters = np.stack(
        [
            np.full(len(probes), _LOW_LANE_MASKS[_LANES * (bias >> bit & 1)])
            for bit in range(width)
        ]
    )
    comparisons = np.arange(len(probes))
    for bit in range(0, 64, 2):
        low_diff, high_diff = (
            planes[plane][blocks] ^ -(probes >> plane & 1) for plane in (bit, bit + 1)
        )
        # A carry-save adder accumulates two difference planes and propagates a single carry.
        parity = low_diff ^ high_diff
        carry = low_diff & high_diff | parity & counters[0]
        counters[0] ^= parity
        for counter in counters[1:]:
            counter ^= carry
            carry &= ~counter
        masks = masks & ~carry
        if not masks.all():
            active = np.flatnonzero(masks)
            comparisons, probes, blocks, masks = (
                comparisons[active],
                probes[active],
                blocks[active],
                masks[active],
            )
            counters = counters.take(active, axis=1)
    match_idx, lane = np.nonzero(unpack_bits(masks))
    return comparisons[match_idx], lane


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run vectorized union-find: attach each root to its smallest adjacent root, compress paths, and repeat."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots

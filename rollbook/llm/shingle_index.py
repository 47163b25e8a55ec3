"""Find text windows that contain a minimum share of an item's weighted shingles, with no false negatives.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). An item's anchors are its highest-weight shingles,
chosen so that the rest sum to less than the threshold. Every matching window must therefore contain an anchor, so
only windows around anchors are scored. Phrases common to many items have low weight and are rarely anchors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from rollbook.llm.arrays import (
    slice_by_size,
    concat_ranges,
    mix64,
    compute_start_offsets,
)

# An item's total weight in fixed point. Shares are rounded up to integers so running sums never drift or undercount.
_SHARE_SCALE = 1 << 44
_HIT_BATCH_SIZE = 1 << 19


class ShingleIndex(NamedTuple):
    """Inverted shingle index. Each entry is a (shingle, item) pair, with the shingle's count and share in the item.

    ``anchor_items`` holds a posting list per shingle: the items for which it is an anchor.
    """

    width: int
    needed: int
    sizes: np.ndarray
    shingles: pd.Index
    entries: pd.Index
    counts: np.ndarray
    shares: np.ndarray
    anchor_bounds: np.ndarray
    anchor_items: np.ndarray

    @classmethod
    def of(
        cls,
        items: Sequence[np.ndarray],
        width: int,
        weight_fn: Callable[[int], float],
        min_share: float,
    ) -> ShingleIndex:
        """Index items given as word hashes. Items must be non-empty, and need at least ``width`` words to match."""
        hashes = [hash_shingles(item, width) for item in items]
        shingles, shingle_ids = np.unique(np.concatenate(hashes), return_inverse=True)
        item_ids = np.repeat(
            np.arange(len(items)), [len(item_hashes) for item_hashes in hashes]
        )
        entries, counts = np.unique(
            shingle_ids * len(items) + item_ids, return_counts=True
        )
        shingle_ids, item_ids = np.divmod(entries, len(items))
        weights = np.fromiter(map(weight_fn, shingles.tolist()), float)[shingle_ids]
        shares = np.ceil(
            _SHARE_SCALE * weights / np.bincount(item_ids, weights * counts)[item_ids]
        ).astype(np.int64)
        threshold = int(_SHARE_SCALE * (min_share - 1e-9))

        share_order = np.lexsort((shares, item_ids))
        entry_counts = np.bincount(item_ids)
        totals = (shares * counts)[share_order]
        cumulative = np.cumsum(totals) - np.repeat(
            compute_start_offsets(totals)[compute_start_offsets(entry_counts)],
            entry_counts,
        )
        anchors = np.sort(share_order[cumulative >= threshold])
        bounds = np.searchsorted(shingle_ids[anchors], np.arange(len(shingles) + 1))
        sizes = np.array([len(words) for words in items])
        return cls(
            width,
            threshold,
            sizes,
            pd.Index(shingles),
            pd.Index(entries),
            counts,
            shares,
            bounds,
            item_ids[anchors],
        )

    def best_windows(
        self, words: np.ndarray, text_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (start offsets, item ids) for windows of the concatenated texts that meet the threshold.

        Includes the earliest top-scoring window for each text and item. A text shorter than the item is one window.
        """
        if len(words) < self.width:
            return
        shingle_ids = self.shingles.get_indexer(hash_shingles(words, self.width))
        text_ends = np.cumsum(text_lengths)
        positions = np.flatnonzero(shingle_ids >= 0)
        text_ids = np.searchsorted(text_ends, positions, side="right")
        in_bounds = positions + self.width <= text_ends[text_ids]
        positions, shingle_ids, text_starts = (
            positions[in_bounds],
            shingle_ids[positions[in_bounds]],
            compute_start_offsets(text_lengths)[text_ids[in_bounds]],
        )

        starts = self.anchor_bounds[shingle_ids]
        ends = self.anchor_bounds[shingle_ids + 1]
        for chunk in slice_by_size(
            2 * self.sizes.max() * (ends - starts), _HIT_BATCH_SIZE
        ):
            item_counts = ends[chunk] - starts[chunk]
            candidate_items = self.anchor_items[
                concat_ranges(starts[chunk], item_counts)
            ]
            hits, item_ids = self._around(
                positions, np.repeat(positions[chunk], item_counts), candidate_items
            )
            entry_ids = self.entries.get_indexer(
                shingle_ids[hits] * len(self.sizes) + item_ids
            )
            matched = np.argsort(entry_ids, kind="stable")[
                np.count_nonzero(entry_ids < 0) :
            ]
            yield self._best(
                entry_ids[matched],
                item_ids[matched],
                positions[hits[matched]],
                text_starts[hits[matched]],
                len(words),
            )

    def _around(
        self, positions: np.ndarray, anchors: np.ndarray, item_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each item, find which sorted ``positions`` can share a window with an anchor, deduplicated and in order."""
        order = np.lexsort((anchors, item_ids))
        anchors = anchors[order]
        item_ids = item_ids[order]
        radius = self.sizes[item_ids] - self.width
        starts = np.searchsorted(positions, anchors - radius)
        ends = np.searchsorted(positions, anchors + radius, side="right")
        starts[1:] = np.maximum(
            starts[1:], np.where(item_ids[1:] == item_ids[:-1], ends[:-1], 0)
        )
        return concat_ranges(starts, ends - starts), np.repeat(item_ids, ends - starts)

    def _best(
        self,
        entry_ids: np.ndarray,
        item_ids: np.ndarray,
        positions: np.ndarray,
        text_starts: np.ndarray,
        word_count: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select the top-scoring window for each text and item, given hits sorted by entry and then by position.

        A sliding window's score only increases when a hit enters, so only those positions are scored. A hit counts until
        it leaves, except while the window already holds as many earlier copies of its shingle as the item contains.
        """
        starts = np.maximum(positions + self.width - self.sizes[item_ids], text_starts)
        prior_hits = np.arange(len(entry_ids)) - self.counts[entry_ids]
        is_repeat = (prior_hits >= 0) & (
            entry_ids.take(prior_hits, mode="clip") == entry_ids
        )
        active_from = np.maximum(
            starts, np.where(is_repeat, positions.take(prior_hits, mode="clip") + 1, 0)
        )

        offsets = item_ids * word_count
        events = np.concatenate([offsets + active_from, offsets + positions + 1])
        order = np.argsort(events)
        running_scores = np.cumsum(
            np.concatenate([self.shares[entry_ids], -self.shares[entry_ids]])[order]
        )
        scores = running_scores[
            np.searchsorted(events[order], offsets + starts, side="right") - 1
        ]

        matches = np.flatnonzero(scores >= self.needed)
        ranked = matches[np.lexsort((starts[matches], -scores[matches]))]
        best = ranked[np.unique((offsets + text_starts)[ranked], return_index=True)[1]]
        return starts[best], item_ids[best]


def hash_shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hash each shingle of ``width`` consecutive words. Shorter inputs are hashed as a single shingle."""
    width = min(width, len(words))
    count = len(words) - width + 1
    hashes = words[:count]
    for offset in range(1, width):
        hashes = mix64(hashes) + words[offset : offset + count]
    return hashes.view(np.int64)

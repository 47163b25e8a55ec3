"""Segmentation lattices over a subword vocabulary, with likelihoods and expected counts by forward-backward."""

from __future__ import annotations

import base64
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd

from rollbook.llm.arrays import concat_ranges

# A trie of subword pieces. Transition n, keyed by 256 * node + byte, leads to node n + 1; the root is node 0.
# The array maps each node to the index of the piece that ends there, or -1.
Trie = tuple[pd.Index, np.ndarray]


def read_pieces(rank_file: str) -> list[bytes]:
    """Read the newline-free pieces of a ``.tiktoken`` file, adding all single bytes so any word can be segmented."""
    vocab = {
        base64.b64decode(line.split()[0])
        for line in Path(rank_file).read_bytes().splitlines()
    }
    return sorted(
        piece
        for piece in vocab | {bytes([byte]) for byte in range(256)}
        if piece and b"\n" not in piece
    )


def build_trie(pieces: list[bytes]) -> Trie:
    transitions: dict[int, int] = {}
    terminal_nodes = []
    for piece in pieces:
        node = 0
        for byte in piece:
            node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
        terminal_nodes.append(node)
    piece_by_node = np.full(len(transitions) + 1, -1)
    piece_by_node[terminal_nodes] = np.arange(len(pieces))
    return pd.Index(list(transitions)), piece_by_node


@dataclass(frozen=True)
class Lattice:
    """Lattice of concatenated words. States are byte offsets; each ``piece`` is an edge from ``start`` to ``end``."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    last_states: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, trie: Trie) -> Lattice:
        """Traverse the trie from all byte offsets at once. Words are prefixed with a space, the word-start marker."""
        transitions, piece_by_node = trie
        data = np.frombuffer((" " + "\n ".join(words) + "\n").encode(), np.uint8)
        start = end = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        edges = []
        while len(node):
            node = transitions.get_indexer(256 * node + data[end]) + 1
            active = np.flatnonzero(node)
            start = start[active]
            end = end[active] + 1
            node = node[active]
            matched = np.flatnonzero(piece_by_node[node] >= 0)
            edges.append((start[matched], end[matched], piece_by_node[node[matched]]))
        return cls(*map(np.concatenate, zip(*edges)), np.flatnonzero(data == ord("\n")))

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over segmentations, for each column of ``log_probs``."""
        return self._forward(log_probs)[self.last_states]

    def expected_uses(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under the posterior over segmentations (forward-backward)."""
        word_by_state = np.repeat(np.arange(len(word_counts)), self._states_per_word())
        bytes_left = self.last_states[word_by_state] - np.arange(len(word_by_state))
        forward = self._forward(log_probs)
        backward = self._path_sums(self.end, self.start, bytes_left, log_probs)
        edge_log_probs = (
            forward[self.start] + log_probs[self.piece] + backward[self.end]
        )
        posterior = np.exp(
            edge_log_probs - forward[self.last_states][word_by_state[self.start]]
        )
        return np.bincount(
            self.piece,
            posterior * word_counts[word_by_state[self.start]],
            len(log_probs),
        )

    def _states_per_word(self) -> np.ndarray:
        return np.diff(self.last_states, prepend=-1)

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        return self._path_sums(
            self.start, self.end, concat_ranges(0, self._states_per_word()), log_probs
        )

    def _path_sums(
        self,
        source: np.ndarray,
        target: np.ndarray,
        depth: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp over all paths from depth 0 to each state, depth by depth across all words."""
        order = np.argsort(depth[target] * len(depth) + target)
        source = source[order]
        target = target[order]
        piece = self.piece[order]
        edge_offsets = np.flatnonzero(np.diff(target, prepend=-1, append=-1))
        states = target[edge_offsets[:-1]]
        log_sums = np.zeros((len(depth), *weights.shape[1:]))
        for start, end in pairwise(
            np.flatnonzero(np.diff(depth[states], prepend=-1, append=-1))
        ):
            edges = slice(edge_offsets[start], edge_offsets[end])
            incoming = log_sums.take(source[edges], axis=0) + weights.take(
                piece[edges], axis=0
            )
            log_sums[states[start:end]] = np.logaddexp.reduceat(
                incoming, edge_offsets[start:end] - edges.start
            )
        return log_sums

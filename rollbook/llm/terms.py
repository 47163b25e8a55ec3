"""Dictionary-encoded term sequences, which let a task process each distinct term only once per chunk."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rollbook.llm.arrays import concat_ranges, compute_start_offsets


@dataclass(frozen=True)
class Terms:
    """The flattened terms of a batch of texts: ``ids`` index ``vocabulary``, ``lengths`` counts terms per text."""

    vocabulary: pa.Array
    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def encode(cls, strings: pa.Array, lengths: np.ndarray) -> Terms:
        encoded = strings.dictionary_encode()
        return cls(
            encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), lengths
        )

    @classmethod
    def from_lists(cls, term_lists: pa.Array) -> Terms:
        """Build from one list of strings per text, dropping empty strings."""
        strings = term_lists.flatten()
        non_empty = pc.binary_length(strings).to_numpy() > 0
        lengths = _sum_runs(non_empty, term_lists.value_lengths().to_numpy())
        return cls.encode(
            strings if non_empty.all() else strings.filter(non_empty), lengths
        )

    def distinct(self) -> np.ndarray:
        """Return the vocabulary as Python strings."""
        return self.vocabulary.to_numpy(zero_copy_only=False)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each term occurrence, stable across chunks."""
        encoded = self.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )[self.ids]

    def text_numbers(self) -> np.ndarray:
        """Return the index of the source text for each term occurrence."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def split(self, subterm_lists: pa.Array) -> Terms:
        """Replace each term with its subterms; ``subterm_lists`` holds one list per vocabulary entry."""
        subterms = Terms.from_lists(subterm_lists)
        counts = subterms.lengths[self.ids]
        ids = subterms.ids[
            concat_ranges(compute_start_offsets(subterms.lengths)[self.ids], counts)
        ]
        return Terms(subterms.vocabulary, ids, _sum_runs(counts, self.lengths))


def tokenize_on_whitespace(texts: pa.Array) -> Terms:
    """Split texts on ASCII whitespace, lowercasing only A-Z."""
    return Terms.from_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def tokenize_by_character_class(texts: pa.Array, char_class: str) -> Terms:
    """Lowercase texts and extract runs of the regex class ``char_class``, which must not match whitespace."""
    words = tokenize_on_whitespace(texts)
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), f"[^{char_class}]+", " "
    )
    return words.split(pc.ascii_split_whitespace(cleaned))


def _sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    prefix_sums = np.concatenate([[0], np.cumsum(values)])
    return np.diff(prefix_sums[np.cumsum(lengths)], prepend=0)

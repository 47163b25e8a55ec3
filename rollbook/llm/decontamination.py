"""Detect documents that contain an exact or near match of a benchmark item.

`ShingleIndex` finds the document windows that share enough shingles with an item. Items shorter than a shingle
are looked up by the SimHash of their words in a `WindowIndex`. That is unsuitable for longer items, as an edit
can move a fingerprint beyond any small radius. Candidates are verified by exact weighted shingle overlap.
The benchmark is broadcast in partitions of bounded size, so the corpus is scanned but never shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import compute_start_offsets
from rollbook.llm.documents import (
    DOC_KEY_COLUMNS,
    doc_key_columns,
    apply_text_udf,
    text_or_empty,
)
from rollbook.llm.shingle_index import ShingleIndex, hash_shingles
from rollbook.llm.terms import tokenize_by_character_class
from rollbook.llm.window_index import WindowIndex
from rollbook.operators.frames import union_all
from rollbook.sources.scratch import materialize, materialize_with_metrics, release

# Approximate number of benchmark words per broadcast, which takes a few tens of megabytes.
PARTITION_WORDS = 500_000
# Approximate size of an item's index entries, measured in words.
_ITEM_OVERHEAD = 30
_WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    radius: int = 7,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    part_words: int = PARTITION_WORDS,
) -> DataFrame:
    """Return each document's `DOC_KEY_COLUMNS` and ``leaks``: ``item_id``, ``similarity`` and ``first_word`` per match.

    Words are lowercased runs of letters and digits. A window has as many words as the item. Its similarity
    is the weighted fraction of the item's shingles that it contains, with shingles common to many items
    weighted lower. The best window with at least ``min_similarity`` is reported; ties go to the earliest.
    ``radius`` is the Hamming radius for looking up items shorter than a shingle and does not affect results.

    Texts are searched in full, and a text with fewer words than an item is compared as a single window.
    Null or empty texts have no matches, and duplicate documents are reported once.
    Items without words never match, duplicate items count once, and items shorter than a shingle must match exactly.
    Either input may be empty, and other columns are ignored.
    """
    items = benchmark.select("item_id", text_or_empty()).distinct()
    items = items.withColumn(
        "shingles",
        apply_text_udf(
            lambda texts: _build_shingle_lists(texts, shingle_words), "array<long>"
        ),
    )
    items, metrics = materialize_with_metrics(
        items, count=F.count("*"), words=F.sum(F.size("shingles") + _ITEM_OVERHEAD)
    )
    n_partitions = max(1, math.ceil((metrics["words"] or 0) / part_words))
    nonempty_items = items.filter(F.size("shingles") > 0).withColumn(
        "part", F.pmod(F.hash("item_id", "text"), F.lit(n_partitions))
    )
    shingle_stats = nonempty_items.select(
        "part", F.explode(F.array_distinct("shingles")).alias("shingle")
    ).groupBy("shingle")
    shingle_stats = shingle_stats.agg(
        F.count("*").alias("holders"), F.collect_set("part").alias("parts")
    )
    shared_shingles = materialize(shingle_stats.filter(F.col("holders") > 1))

    def build_matches_column(partition_id: int) -> Column:
        partition_items = (
            nonempty_items.filter(F.col("part") == partition_id)
            .select("item_id", "text")
            .toArrow()
        )
        item_counts = dict(
            shared_shingles.filter(F.array_contains("parts", partition_id))
            .select("shingle", "holders")
            .collect()
        )
        id_type = items.schema["item_id"].dataType.simpleString()
        result_type = (
            f"array<struct<item_id {id_type}, similarity double, first_word long>>"
        )
        if not partition_items.num_rows:
            return F.array().cast(result_type)
        word_hashes = _hash_words(partition_items["text"].combine_chunks())
        fields = (
            partition_items["item_id"].combine_chunks(),
            word_hashes,
            item_counts,
            metrics["count"],
            shingle_words,
            min_similarity,
        )
        short_items = [item for item in word_hashes if len(item) < shingle_words]
        window_index = WindowIndex.of(short_items, radius) if short_items else ()
        shingle_index = ShingleIndex.of(
            word_hashes,
            shingle_words,
            _BenchmarkPartition(*fields).rarity,
            min_similarity,
        )
        partition_broadcast = docs.sparkSession.sparkContext.broadcast(
            (fields, tuple(window_index), tuple(shingle_index))
        )

        def search(texts: pa.Array) -> pa.Array:
            partition, windows, shingles = partition_broadcast.value
            return _BenchmarkPartition(*partition).leaks(
                texts,
                WindowIndex(*windows) if windows else None,
                ShingleIndex(*shingles),
            )

        return apply_text_udf(search, result_type)

    scans = [
        docs.select(
            *doc_key_columns(), build_matches_column(partition_id).alias("leaks")
        )
        for partition_id in range(n_partitions)
    ]
    release(items, shared_shingles)
    return (
        union_all(scans)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.sort_array(F.flatten(F.collect_set("leaks"))).alias("leaks"))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows that `find_contamination` flags with these options. Other rows, including duplicates, are unchanged."""
    contaminated = find_contamination(docs, benchmark, **options).filter(
        F.size("leaks") > 0
    )
    keyed_docs = docs.select(
        F.struct(*doc_key_columns()).alias("key"), F.struct("*").alias("row")
    )
    return keyed_docs.join(
        materialize(contaminated.select(F.struct(*DOC_KEY_COLUMNS).alias("key"))),
        "key",
        "left_anti",
    ).select("row.*")


class _BenchmarkPartition(NamedTuple):
    """One benchmark partition. ``holders`` maps each shingle found in multiple items to its benchmark-wide item count."""

    ids: pa.Array
    words: list[np.ndarray]
    holders: dict[int, int]
    benchmark_size: int
    shingle_words: int
    min_similarity: float

    def leaks(
        self,
        texts: pa.Array,
        window_index: WindowIndex | None,
        shingle_index: ShingleIndex,
    ) -> pa.Array:
        terms = tokenize_by_character_class(texts, _WORD_CHARACTERS)
        word_hashes = terms.hashes()
        text_starts = compute_start_offsets(terms.lengths)
        best_matches: dict[tuple[int, int], tuple[float, int]] = {}
        for starts, item_indices in _iter_candidate_windows(
            word_hashes, terms.lengths, window_index, shingle_index
        ):
            window_text_indices = np.searchsorted(text_starts, starts, side="right") - 1
            for start, item_idx, text_idx in zip(
                starts.tolist(), item_indices.tolist(), window_text_indices.tolist()
            ):
                window_size = min(len(self.words[item_idx]), terms.lengths[text_idx])
                first_word = start - text_starts[text_idx]
                best_similarity, best_first_word = best_matches.get(
                    (text_idx, item_idx), (-1.0, 0)
                )
                if (
                    best_similarity < 1 or first_word < best_first_word
                ) and first_word + window_size <= terms.lengths[text_idx]:
                    similarity = self._similarity(
                        item_idx, word_hashes[start : start + window_size]
                    )
                    if similarity >= self.min_similarity and (
                        similarity,
                        -first_word,
                    ) > (best_similarity, -best_first_word):
                        best_matches[text_idx, item_idx] = similarity, first_word

        matches = np.array(
            [(*key, *best_matches[key]) for key in sorted(best_matches)],
            "i8, i8, f8, i8",
        )
        text_indices, item_indices, similarities, first_words = (
            matches[name].copy() for name in matches.dtype.names
        )
        fields = {
            "item_id": self.ids.take(item_indices),
            "similarity": similarities,
            "first_word": first_words,
        }
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )

    def rarity(self, shingle: int) -> float:
        return math.log1p(self.benchmark_size / self.holders.get(shingle, 1))

    def _similarity(self, item_idx: int, window: np.ndarray) -> float:
        item_shingles, window_shingles = (
            Counter(_build_shingles(words, self.shingle_words))
            for words in (self.words[item_idx], window)
        )
        return self._weight(item_shingles & window_shingles) / self._weight(
            item_shingles
        )

    def _weight(self, shingles: Counter) -> float:
        return math.fsum(map(self.rarity, shingles.elements()))


def _iter_candidate_windows(
    word_hashes: np.ndarray,
    lengths: np.ndarray,
    window_index: WindowIndex | None,
    shingle_index: ShingleIndex,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of candidate windows to verify, as start offsets and item indices."""
    yield from shingle_index.best_windows(word_hashes, lengths)
    if window_index:
        short_item_indices = np.flatnonzero(shingle_index.sizes < shingle_index.width)
        yield from (
            (starts, short_item_indices[items])
            for starts, items in window_index.near_windows(word_hashes)
        )


def _hash_words(texts: pa.Array) -> list[np.ndarray]:
    terms = tokenize_by_character_class(texts, _WORD_CHARACTERS)
    return np.split(terms.hashes(), np.cumsum(terms.lengths)[:-1])


def _build_shingles(word_hashes: np.ndarray, width: int) -> list[int]:
    return hash_shingles(word_hashes, width).tolist()


def _build_shingle_lists(texts: pa.Array, width: int) -> pa.Array:
    return pa.array(
        [_build_shingles(word_hashes, width) for word_hashes in _hash_words(texts)],
        pa.list_(pa.int64()),
    )

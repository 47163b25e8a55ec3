"""A log-frequency Bloom filter (Talbot and Osborne, EMNLP 2007): approximate counts in a few bits per key.

A count is quantised to its bit length, and the key is inserted once for each level up to that length.
A lookup probes successive levels until one is absent; it may overestimate the level, but never underestimates it.
Keys are partitioned into segments, each an independent filter that one task counts, sizes and populates. All bits
of an entry lie in one 64-bit word, so a probe needs a single memory access.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rollbook.llm.arrays import mix64
from rollbook.llm.documents import iter_chunks, text_or_empty
from rollbook.session import get_shuffle_partitions
from rollbook.sources.scratch import materialize_with_metrics, create_workspace
from rollbook.sources.storage import Storage

# Together these give a false positive rate of about 1% per probe.
_BITS_PER_ENTRY = 12
_BITS_SET = 5
# Maximum number of keys a task holds at once.
_KEYS_PER_SEGMENT = 1 << 21
# The filter is broadcast in shards of about this size, so it is never collected all at once.
_PARCEL_BYTES = 8 << 20
_LEVELS = 63
# Midpoint of each level's count range.
ESTIMATED_COUNTS = np.array(
    [0, *((3 * 2.0 ** (level - 1) - 1) / 2 for level in range(1, _LEVELS + 1))]
)


@dataclass(frozen=True)
class FrequencyFilter:
    """A segmented filter. ``table`` stores the ``bits`` of each non-empty ``segment``, ``n_bytes`` in total."""

    table: DataFrame
    segments: int
    n_bytes: int

    @classmethod
    def count(
        cls,
        docs: DataFrame,
        extract_keys: Callable[[pa.Array], np.ndarray],
        total_keys: int,
    ) -> FrequencyFilter:
        """Count the 64-bit hashes that ``extract_keys`` finds in texts, at most ``total_keys`` including duplicates."""
        n_segments = max(
            8 * get_shuffle_partitions(docs.sparkSession),
            math.ceil(total_keys / _KEYS_PER_SEGMENT),
        )

        def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                keys, counts = np.unique(
                    extract_keys(chunk["text"]), return_counts=True
                )
                segment_ids, offsets = _find_segment_runs(keys, n_segments)
                keys, counts = (
                    pa.ListArray.from_arrays(offsets, values.view(np.int64))
                    for values in (keys, counts)
                )
                yield pa.record_batch(
                    {"segment": segment_ids, "keys": keys, "counts": counts}
                )

        def build_segment(group: pa.Table) -> pa.Table:
            keys, counts = (
                pc.list_flatten(group[name]).to_numpy() for name in ("keys", "counts")
            )
            keys, inverse = np.unique(keys.view(np.uint64), return_inverse=True)
            _, levels = np.frexp(np.bincount(inverse, counts))
            return pa.table(
                {
                    "segment": group["segment"][:1],
                    "bits": [_build_segment_bits(keys, levels).tobytes()],
                }
            )

        partial_counts = docs.select(text_or_empty()).mapInArrow(
            count_keys, "segment long, keys array<long>, counts array<long>"
        )
        segment_bits = partial_counts.groupBy("segment").applyInArrow(
            build_segment, "segment long, bits binary"
        )
        table, metrics = materialize_with_metrics(
            segment_bits, n_bytes=F.sum(F.length("bits"))
        )
        return cls(table, n_segments, metrics["n_bytes"] or 0)

    def broadcast(self) -> Callable[[np.ndarray], np.ndarray]:
        """Distribute the whole filter to the workers and return a function that tasks call to look up key levels.

        With a shared mount, all workers memory-map one file. Otherwise each worker holds its own copy.
        """
        spark = self.table.sparkSession
        workspace = create_workspace(spark, "filter", until_exit=True)
        mounted_path = Storage(spark, workspace).mounted_path(workspace)
        return self._mapped(f"{mounted_path}/bits") if mounted_path else self._copied()

    def _mapped(self, path: str) -> Callable[[np.ndarray], np.ndarray]:
        # An empty segment is stored as a single zero word.
        sizes = np.ones(self.segments, np.uint64)
        for segment_id, n_bytes in self.table.select(
            "segment", F.length("bits")
        ).collect():
            sizes[segment_id] = n_bytes // 8
        starts = np.cumsum(sizes) - sizes

        # Idempotent: a retried task writes the same bytes at the same offset.
        def write_segment(row: Row) -> None:
            with open(path, "r+b") as file:
                file.seek(8 * int(starts[row.segment]))
                file.write(row.bits)

        with open(path, "xb") as filter_file:
            filter_file.truncate(8 * int(sizes.sum()))
        self.table.foreach(write_segment)

        def get_levels(keys: np.ndarray) -> np.ndarray:
            segment_ids = _assign_segments(keys, len(starts))
            return _lookup_levels(
                np.asarray(np.memmap(path, np.uint64, "r")),
                keys,
                starts[segment_ids],
                sizes[segment_ids],
            )

        return get_levels

    def _copied(self) -> Callable[[np.ndarray], np.ndarray]:
        sc = self.table.sparkSession.sparkContext
        # Shard id, word offset and word count of each segment. Empty segments belong to no shard.
        layout = np.full((3, self.segments), np.iinfo(np.uint64).max)
        shards, buffer = [], bytearray()
        for segment_id, bits in self.table.toLocalIterator():
            if len(buffer) >= _PARCEL_BYTES:
                shards.append(sc.broadcast(buffer))
                buffer = bytearray()
            layout[:, segment_id] = len(shards), len(buffer) // 8, len(bits) // 8
            buffer += bits
        shards.append(sc.broadcast(buffer))
        layout_broadcast = sc.broadcast(layout)

        def get_levels(keys: np.ndarray) -> np.ndarray:
            shard_by_segment, starts, sizes = layout_broadcast.value
            segment_ids = _assign_segments(keys, len(starts))
            shard_ids = shard_by_segment[segment_ids]
            levels = np.zeros(len(keys), np.int8)
            for shard_id, shard in enumerate(shards):
                indices = np.flatnonzero(shard_ids == shard_id)
                words = np.frombuffer(shard.value, np.uint64)
                levels[indices] = _lookup_levels(
                    words,
                    keys[indices],
                    starts[segment_ids[indices]],
                    sizes[segment_ids[indices]],
                )
            return levels

        return get_levels

    def look_up(
        self,
        blocks: DataFrame,
        extract_keys: Callable[[pa.Table], np.ndarray],
        n_blocks: int,
        total_keys: int,
    ) -> DataFrame:
        """Probe a filter of any size by shuffling the keys that ``extract_keys`` finds in each ``block`` to their segments.

        A block requests each distinct key once, in one row per segment, so frequent keys do not cause skew.
        Its ``levels`` are byte strings that, when concatenated, hold one byte per distinct key in ascending key order.
        """
        n_segments = self.segments
        n_salts = max(
            1, math.ceil(max(total_keys / n_segments, n_blocks) / _KEYS_PER_SEGMENT)
        )

        def build_requests(block: pa.Table) -> pa.Table:
            keys = np.sort(pc.unique(extract_keys(block)).to_numpy())
            segment_ids, offsets = _find_segment_runs(keys, n_segments)
            block_ids = pa.repeat(block["block"][0], len(segment_ids))
            key_lists = pa.ListArray.from_arrays(offsets, keys.view(np.int64))
            return pa.table(
                {"block": block_ids, "segment": segment_ids, "keys": key_lists}
            )

        def probe_segment(requests: pa.Table, segment: pa.Table) -> pa.Table:
            keys = pc.list_flatten(requests["keys"]).to_numpy().view(np.uint64)
            words = np.frombuffer(
                segment["bits"][0].as_py() if segment.num_rows else bytes(8), np.uint64
            )
            levels = _lookup_levels(
                words, keys, np.zeros_like(keys), np.full_like(keys, len(words))
            ).tobytes()
            offsets = accumulate(
                pc.list_value_length(requests["keys"]).to_pylist(), initial=0
            )
            results = pa.array(
                [levels[start:end] for start, end in pairwise(offsets)], pa.binary()
            )
            return requests.select(["block", "segment"]).append_column(
                "levels", results
            )

        requests = blocks.groupBy("block").applyInArrow(
            build_requests, "block long, segment long, keys array<long>"
        )
        requests = requests.withColumn(
            "lane", F.pmod("block", F.lit(n_salts)).cast("int")
        )
        replicated_segments = self.table.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        )
        cogrouped = requests.groupBy("segment", "lane").cogroup(
            replicated_segments.groupBy("segment", "lane")
        )
        results = cogrouped.applyInArrow(
            probe_segment, "block long, segment long, levels binary"
        )
        ordered_levels = F.sort_array(F.collect_list(F.struct("segment", "levels")))[
            "levels"
        ]
        return results.groupBy("block").agg(ordered_levels.alias("levels"))


def _assign_segments(keys: np.ndarray, n_segments: int) -> np.ndarray:
    """Range-partition keys into segments, so sorted keys get ascending segment ids."""
    return ((keys >> 32) * n_segments >> 32).view(np.int64)


def _find_segment_runs(
    keys: np.ndarray, n_segments: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct segment ids of the sorted keys and the offsets that delimit each segment's run."""
    segment_ids = _assign_segments(keys, n_segments)
    offsets = np.flatnonzero(np.diff(segment_ids, prepend=-1, append=-1))
    return segment_ids[offsets[:-1]], offsets


def _locate_entries(
    keys: np.ndarray, level: int, sizes: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word offset within its segment and its bit mask at the given level."""
    hashes = mix64(keys + level)
    masks = np.zeros_like(keys)
    for i in range(_BITS_SET):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return (hashes >> 32) * sizes >> 32, masks


def _build_segment_bits(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    words = np.zeros(1 + int(levels.sum()) * _BITS_PER_ENTRY // 64, np.uint64)
    for level in range(1, int(levels.max()) + 1):
        np.bitwise_or.at(words, *_locate_entries(keys, level, len(words)))
        keys = keys[levels > level]
        levels = levels[levels > level]
    return words


def _lookup_levels(
    words: np.ndarray, keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    levels = np.zeros(len(keys), np.int8)
    active_indices = np.arange(len(keys))
    for level in range(1, _LEVELS + 1):
        word_offsets, masks = _locate_entries(
            keys[active_indices], level, sizes[active_indices]
        )
        active_indices = active_indices[
            words[starts[active_indices] + word_offsets] & masks == masks
        ]
        if not len(active_indices):
            break
        levels[active_indices] = level
    return levels

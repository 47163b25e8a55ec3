"""Near-duplicate detection with SimHash (Charikar, STOC 2002; Manku, Jain and Das Sarma, WWW 2007).

Only fingerprints are shuffled, and they are deduplicated first. Candidates that match on enough bit blocks
are grouped into cells of bounded size, where `bit_planes` compares them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import majority_bits, slice_by_size
from rollbook.llm.bit_planes import find_spanning_edges
from rollbook.llm.documents import (
    DOC_KEY_COLUMNS,
    fetch_documents,
    doc_key_columns,
    apply_text_udf,
)
from rollbook.operators.components import connected_components
from rollbook.operators.skew import skew_aware_join
from rollbook.sources.scratch import materialize, materialize_with_count, release

# Buckets with more fingerprints than this are split into tiles, and each pair of tiles is compared in its own cell.
TILE_SIZE = 4_096
_SEED = 42
_FINGERPRINT_BATCH_SIZE = 1 << 18


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of ``text``: the bits set in over half of the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Repeated shingles count each time. A text
    with fewer than ``shingle_words`` words forms one shingle, and a text with no words has fingerprint 0.
    """

    def simhash_text(text: bytes) -> np.uint64:
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
        return majority_bits(np.fromiter(hashes, np.uint64))

    def simhash_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return pa.array(
            np.fromiter(map(simhash_text, encoded), np.uint64).view(np.int64)
        )

    return apply_text_udf(simhash_batch, "long")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `DOC_KEY_COLUMNS`, ``fingerprint``, ``component_id`` and ``kept`` flag.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``. Each connected
    component is labelled with its smallest id, and that document is kept. Null ids sort last, and ties between
    equal ids are broken by text hash. Null and empty texts have fingerprint 0 and are linked like any other.
    Texts are not truncated, and duplicates of a document produce identical rows.
    Empty input produces an empty result, and other columns are ignored.
    """
    fingerprints = materialize(
        docs.select(*doc_key_columns(), fingerprint(shingle_words).alias("fingerprint"))
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOC_KEY_COLUMNS)
    distinct, count = materialize_with_count(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = connected_components(
        build_fingerprint_edges(distinct, count, max_distance)
    )
    linked = materialize(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    canonical_docs = linked.groupBy("component").agg(F.min("first").alias("leader"))
    with_canonical = skew_aware_join(
        linked.select("fingerprint", "component"), canonical_docs, "component"
    )
    canonical_key = F.coalesce("leader", "first").alias("leader")
    lookup = materialize(
        distinct.join(with_canonical, "fingerprint", "left").select(
            "fingerprint", canonical_key
        )
    )
    release(distinct, components, linked)

    return skew_aware_join(fingerprints, lookup, "fingerprint").select(
        *DOC_KEY_COLUMNS,
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (sort_key == F.col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one unchanged row per `find_near_duplicates` component, even if its document is duplicated."""
    components = find_near_duplicates(docs, shingle_words, max_distance)
    return fetch_documents(
        docs, components.filter("kept").select(*DOC_KEY_COLUMNS).distinct()
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, count: int, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Build edges (``a``, ``b``) so that any two fingerprints within ``max_distance`` bits are connected.

    ``fingerprints`` should be materialized and contain ``count`` distinct fingerprints.
    """
    masks = _build_bucket_masks(count, max_distance, tile_size)
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(F.lit(mask)))
        for mask in masks
    ]
    bucketed = fingerprints.select(
        "fingerprint", F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    tile_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    bucketed = skew_aware_join(
        bucketed, materialize(tile_counts.filter(F.col("tiles") > 1)), "bucket", "left"
    )

    num_tiles = F.coalesce("tiles", F.lit(1))
    tile = F.pmod(F.xxhash64("fingerprint"), num_tiles)
    replicated = bucketed.withColumn(
        "partner", F.explode(F.sequence(F.lit(0).cast("long"), num_tiles - 1))
    )
    cells = replicated.groupBy(
        "bucket", F.least(tile, "partner"), F.greatest(tile, "partner")
    )
    cells = cells.agg(F.collect_list("fingerprint").alias("members")).filter(
        F.size("members") > 1
    )

    def compare_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_sizes = batch["members"].value_lengths().to_numpy()
            for chunk in slice_by_size(cell_sizes, _FINGERPRINT_BATCH_SIZE):
                candidates = (
                    batch["members"][chunk].flatten().to_numpy().view(np.uint64)
                )
                a, b = find_spanning_edges(candidates, cell_sizes[chunk], max_distance)
                yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    return cells.select("members").mapInArrow(compare_fingerprints, "a long, b long")


def _build_bucket_masks(count: int, max_distance: int, tile_size: int) -> list[int]:
    """Build bit masks such that any two fingerprints within ``max_distance`` match under at least one mask.

    Such fingerprints differ in at most ``max_distance`` bit blocks and match on the rest. More blocks mean more
    masks but smaller buckets, so use the fewest blocks that keep a typical bucket within one tile.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    matching_blocks = 1
    while 2 * count > tile_size << 64 * matching_blocks // (
        matching_blocks + max_distance
    ):
        matching_blocks += 1
    blocks = np.array_split(
        np.uint64(1) << np.arange(64, dtype=np.uint64), matching_blocks + max_distance
    )
    return [
        int(np.concatenate(subset).sum().view(np.int64))
        for subset in combinations(blocks, matching_blocks)
    ]

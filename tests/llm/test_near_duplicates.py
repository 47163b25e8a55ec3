"""Tests for SimHash connected components against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from rollbook.llm import queries
from rollbook.llm.bit_planes import find_spanning_edges
from rollbook.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    build_fingerprint_edges,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import collect_multiset, data_dir, collect_rows


def simhash(text: str | None) -> int:
    words = split_words(text)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if sum(value >> bit & 1 for value in hashes) > len(hashes) / 2
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> set[frozenset[int]]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def find_near_pairs(fingerprints: Iterable[int], radius: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= radius
    ]


def compute_expected_components(rows: list[tuple]) -> Counter:
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text, *_ in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    expected = Counter()
    for component in find_connected_components(
        distinct_fingerprints, find_near_pairs(distinct_fingerprints, 3)
    ):
        members = [row for row in doc_fingerprints if row[1] in component]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected.update((*member, component_id) for member in members)
    return expected


def generate_boundary_fingerprints(seed: int, count: int, radius: int) -> list[int]:
    """Generate shuffled fingerprints by flipping ``radius`` or ``radius + 1`` bits of previously generated ones."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), radius + rng.randint(0, 1))
        )
        fingerprints = list(
            dict.fromkeys([*fingerprints, rng.choice(fingerprints) ^ flip_mask])
        )
    return rng.sample(fingerprints, count)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_spanning_edges_match_brute_force_components_within_each_cell(radius):
    cell_sizes = np.array([1, 63, 64, 2, 200, 70])
    fingerprints = generate_boundary_fingerprints(radius, cell_sizes.sum(), radius)
    cells = np.split(np.array(fingerprints, object), np.cumsum(cell_sizes)[:-1])
    a, b = find_spanning_edges(np.array(fingerprints, np.uint64), cell_sizes, radius)
    expected = find_connected_components(
        fingerprints, (pair for cell in cells for pair in find_near_pairs(cell, radius))
    )
    assert (
        find_connected_components(fingerprints, zip(a.tolist(), b.tolist())) == expected
    )
    assert len(a) == len(fingerprints) - len(expected)


@pytest.mark.parametrize("assumed_count", [600, 10**9])
def test_tiling_and_large_table_bucketing_preserve_components(spark, assumed_count):
    fingerprints = generate_boundary_fingerprints(1, 600, 3)
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": np.array(fingerprints, np.uint64).view(np.int64)})
    )
    edges = collect_rows(
        build_fingerprint_edges(fingerprints_df, assumed_count, 3, tile_size=8)
    )
    assert find_connected_components(
        fingerprints, ((a % 2**64, b % 2**64) for a, b in edges)
    ) == find_connected_components(fingerprints, find_near_pairs(fingerprints, 3))


def test_components_match_reference_on_sample_table(spark):
    expected = compute_expected_components(
        read_sample_rows("documents", "doc_id", "text")
    )
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    expected_hex = Counter(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )
    assert (
        collect_multiset(queries.simhash_components(spark, data_dir("sf0.001")))
        == expected_hex
    )


def test_components_match_reference_for_edge_cases_and_near_duplicates(spark):
    rows = EDGE_CASE_ROWS + [
        (20 + extra_words, generate_text(1, 900 + extra_words))
        for extra_words in range(12)
    ]
    rows.append((None, generate_text(1, 900).upper()))
    actual = find_near_duplicates(documents(spark, rows)).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == compute_expected_components(rows)


def test_deduplication_keeps_one_row_per_component(spark):
    expected = [
        (1, None),
        (3, "Some text here", "de"),
        (None, "nothing like the others"),
    ]
    duplicates = [
        (2, " "),
        (3, "Some text here", "en"),
        (3, "Some text here", "de"),
        (None, "some TEXT here"),
    ]
    assert collect_multiset(
        drop_near_duplicates(documents(spark, duplicates + expected))
    ) == collect_multiset(documents(spark, expected))

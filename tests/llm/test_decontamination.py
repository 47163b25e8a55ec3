"""Test the window index against brute-force search, and detection of injected synthetic benchmark items."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from rollbook.llm import queries
from rollbook.llm.decontamination import drop_contaminated, find_contamination
from rollbook.llm.window_index import WindowIndex
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    generate_words,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_multiset, data_dir, collect_rows

ITEM_SCHEMA = "item_id string, text string"


def simhash(hashes: list[int]) -> int:
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def count_shingles(words: list[str], width: int) -> Counter:
    return Counter(zip(*(words[offset:] for offset in range(width))))


def find_leaks_brute_force(
    texts: list[list[str]],
    items: list[list[str]],
    width: int = 5,
    min_similarity: float = 0.8,
) -> dict:
    shingles_by_item = [count_shingles(item, min(width, len(item))) for item in items]
    item_frequency = Counter(
        shingle for item_shingles in shingles_by_item for shingle in item_shingles
    )

    def sum_idf(shingles: Counter) -> float:
        return math.fsum(
            math.log1p(len(items) / item_frequency[shingle])
            for shingle in shingles.elements()
        )

    leaks = {}
    for doc_id, text in enumerate(texts):
        for item_index, (item, item_shingles) in enumerate(
            zip(items, shingles_by_item)
        ):
            windows = (
                text[start : start + len(item)]
                for start in range(max(1, len(text) - len(item) + 1))
            )
            scores = [
                sum_idf(count_shingles(window, min(width, len(item))) & item_shingles)
                / sum_idf(item_shingles)
                for window in windows
            ]
            if max(scores, default=0) >= min_similarity:
                leaks[doc_id, str(item_index)] = max(scores), scores.index(max(scores))
    return leaks


def run_leak_detection(
    table, texts: list[list[str]], items: list[list[str]], **options: float
) -> dict:
    docs = table("doc_id long, text string", list(enumerate(map(" ".join, texts))))
    benchmark = table(
        ITEM_SCHEMA,
        [(str(item_index), " ".join(item)) for item_index, item in enumerate(items)],
    )
    rows = find_contamination(docs, benchmark, **options).collect()
    return {
        (row.doc_id, leak.item_id): (leak.similarity, leak.first_word)
        for row in rows
        for leak in row.leaks
    }


@pytest.mark.parametrize("radius", [0, 3, 7, 12])
def test_index_matches_brute_force_within_hamming_radius(monkeypatch, radius):
    monkeypatch.setattr("rollbook.llm.window_index._WINDOWS_AT_ONCE", 97)
    rng = np.random.default_rng(radius)
    words = rng.integers(2**64, size=9, dtype=np.uint64)[rng.integers(9, size=300)]
    items = [
        words[start : start + size]
        for start, size in [(0, 1), (5, 2), (90, 15), (9, 15), (7, 16), (236, 64)]
    ]
    expected = {
        (start, item_index)
        for item_index, (size, item_hash) in enumerate(
            (len(item), simhash(item.tolist())) for item in items
        )
        for start in range(len(words) - size + 1)
        if (simhash(words[start : start + size].tolist()) ^ item_hash).bit_count()
        <= radius
    }
    actual = [
        pair
        for chunk in WindowIndex.of(items, radius).near_windows(words)
        for pair in zip(*chunk)
    ]
    assert sorted(
        pair for pair in actual if pair[0] + len(items[pair[1]]) <= len(words)
    ) == sorted(expected)


def test_detects_leaks_in_sample_data(spark):
    items = read_sample_rows("benchmark", "item_id", "text")
    expected = {
        doc_id: [
            item_id for item_id, item in sorted(items) if item.lower() in text.lower()
        ]
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    }
    rows = queries.benchmark_leaks(spark, data_dir("sf0.001")).collect()
    assert any(expected.values())
    assert {row.doc_id: row.item_ids for row in rows} == expected
    assert all(
        row.contaminated == bool(row.item_ids) == (row.similarity == 1) for row in rows
    )


@pytest.mark.parametrize("part_words", [100, 10_000])
def test_detects_injected_items_regardless_of_benchmark_partitioning(
    spark, table, part_words
):
    item = generate_words(1, 54)
    items = [
        ("long", " ".join(item)),
        ("kin", " ".join(item[:9] + generate_words(2, 30))),
        (None, "Tiny item"),
    ]
    benchmark = table(
        ITEM_SCHEMA, [*items, items[0], ("null", None), ("blank", " ?! ")]
    )
    rows = [
        (1, generate_text(3, 40_000) + " " + " ".join(item)),
        (2, "Quote: " + "!! |\n".join(item).upper() + "."),
        (3, " ".join([*item[:30], "changed", *item[31:]])),
        (4, " ".join(sorted(item))),
        (5, " ".join(item[:27])),
        (6, " ".join(item[27:])),
        (None, "a tiny, item here"),
    ]
    docs = documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    result = find_contamination(
        docs, with_conflicting_columns(benchmark), radius=11, part_words=part_words
    )
    # Of the item's 50 shingles, five are shared with one other of the five items, and the edit breaks five more.
    unique_idf = math.log1p(5)
    shared_idf = math.log1p(5 / 2)
    edited_score = pytest.approx(
        (40 * unique_idf + 5 * shared_idf) / (45 * unique_idf + 5 * shared_idf)
    )
    assert {row.doc_id: list(map(tuple, row.leaks)) for row in result.collect()} == {
        1: [("long", 1.0, 40_000)],
        2: [("long", 1.0, 1)],
        3: [("long", edited_score, 0)],
        4: [],
        5: [],
        6: [],
        None: [(None, 1.0, 1)],
    }


def test_defaults_detect_all_edited_or_truncated_passages_meeting_threshold(table):
    items = [generate_words(size, size) for size in (24, 36, 49, 64)]
    passages = [
        passage
        for item in items
        for count in range(1, 14)
        for passage in (
            item[count:],
            item[:-count],
            item[:10] + item[10 + count :],
            item[:10] + generate_words(count, count) + item[10:],
            item[:10] + generate_words(count, count) + item[10 + count :],
        )
    ]
    texts = [
        generate_words(100 + n, 9) + passage + generate_words(900 + n, 9)
        for n, passage in enumerate(passages)
    ]
    expected = find_leaks_brute_force(texts, items)
    assert 0 < len(expected) < len(texts)
    assert run_leak_detection(table, texts, items) == expected


@pytest.mark.parametrize(("width", "least"), [(5, 0.8), (3, 0.5), (2, 1.0)])
def test_repeated_and_shared_shingle_scores_match_brute_force(table, width, least):
    rng = random.Random(width)
    items = [rng.choices("ab", k=size) for size in (1, 4, 5, 6, 9, 14, 30)] + [
        ["a"] * 12
    ]
    texts = [
        rng.choices("aaabbc"[: rng.randint(3, 6)], k=rng.randrange(90))
        for _ in range(120)
    ]
    actual = run_leak_detection(
        table, texts, items, radius=0, shingle_words=width, min_similarity=least
    )
    assert actual == find_leaks_brute_force(texts, items, width, least)


def test_text_shorter_than_item_is_scored_as_single_window(spark, table):
    item = generate_words(6, 50)
    texts = [
        item[1:],
        item[:-1],
        item[:41],
        item[41:],
        item[:40],
        item[40:],
        [],
        item[:3],
        item[4:46],
    ]
    matched_shingle_counts = {0: 45, 1: 45, 2: 37, 8: 38}
    expected = {
        (doc_id, "0"): (pytest.approx(count / 46), 0)
        for doc_id, count in matched_shingle_counts.items()
    }
    assert run_leak_detection(table, texts, [item]) == expected
    docs = (
        documents(spark, enumerate(map(" ".join, texts)))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    clean_docs = drop_contaminated(docs, table(ITEM_SCHEMA, [("a", " ".join(item))]))
    assert sorted(row.doc_id for row in clean_docs.collect()) == [3, 4, 5, 6, 7]


def test_preserves_uncontaminated_edge_case_rows(spark, table):
    item = generate_text(5, 20)
    contaminated = [
        (7, item, None, None),
        (None, item, None, None),
        (None, item, None, None),
    ]
    clean_docs = drop_contaminated(
        documents(spark, EDGE_CASE_ROWS + contaminated),
        table(ITEM_SCHEMA, [("a", item)]),
    )
    assert collect_multiset(clean_docs) == collect_multiset(
        documents(spark, EDGE_CASE_ROWS)
    )


def test_empty_tables_and_blank_documents(spark, table):
    benchmark = table(ITEM_SCHEMA, [("a", "some item")])
    blank_docs = documents(spark, [(1, None), (1, None), (2, "")])
    assert collect_rows(find_contamination(documents(spark, []), benchmark)) == []
    for items in (benchmark, table(ITEM_SCHEMA, [])):
        assert collect_multiset(
            find_contamination(blank_docs, items).selectExpr("doc_id", "size(leaks)")
        ) == Counter([(1, 0), (2, 0)])

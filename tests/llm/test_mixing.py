"""Tests for data mixing against hand-computed source targets and the expected queue order."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import pytest

from rollbook.llm.mixing import plan_mix
from rollbook.session import settings_applied
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    deduplicate_documents,
    documents,
    generate_text,
    split_words,
)
from tests.support import collect_multiset, collect_rows

# In code point order, the weights are Z 5, a 2, é 1 and null 5. The budget is 150% of 2,800 words; Z is capped at 200.
# The null source's share of the remaining 4,000 is 2,500, capped at 1,900. That leaves 2,100 for a and é.
SOURCE_SIZES = {"Z": 100, "a": 1_000, "é": 750, None: 950}
TARGETS = {"Z": 200, "a": 1_400, "é": 700, None: 1_900}
ROWS = [
    (1_000 * source_index + i, generate_text(i, 2 + 6 * (i % 2)), None, source)
    for source_index, (source, size) in enumerate(SOURCE_SIZES.items())
    for i in range(size // 5)
]
SOURCE_BY_DOC_ID = {row[0]: row[3] for row in ROWS}


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(documents(spark, ROWS), (5, 2, 1), budget_share=1.5, max_epochs=2)


def test_source_usage_is_close_to_capped_targets(mix):
    usage = mix.usage().collect()
    words_by_source = Counter()
    assert sorted(row.doc_id for row in usage) == sorted(SOURCE_BY_DOC_ID)
    for row in usage:
        source = SOURCE_BY_DOC_ID[row.doc_id]
        assert (row.source_size, row.target) == (
            SOURCE_SIZES[source],
            pytest.approx(TARGETS[source]),
        )
        assert row.taken // row.size in (
            row.target // row.source_size,
            -(-row.target // row.source_size),
        )
        words_by_source[source] += row.taken
    assert all(
        abs(words_by_source[source] - target) <= 8 for source, target in TARGETS.items()
    )


def test_queue_is_sorted_by_finish_time_and_stops_at_budget(mix):
    queue = sorted(mix.queue.collect(), key=lambda row: row.words_so_far)
    words_by_source = Counter()
    for row in queue:
        source = SOURCE_BY_DOC_ID[row.doc_id]
        words_by_source[source] += row.size
        assert row.finish_time == pytest.approx(
            words_by_source[source] / (TARGETS[source] / 4_200)
        )
    assert [row.finish_time for row in queue] == sorted(
        row.finish_time for row in queue
    )
    assert [row.words_so_far for row in queue] == list(
        accumulate(row.size for row in queue)
    )
    assert 4_200 - 8 < queue[-1].words_so_far <= 4_200
    sampled_ids = [row.doc_id for row in queue if SOURCE_BY_DOC_ID[row.doc_id] == "é"]
    assert sampled_ids != sorted(sampled_ids)


def test_queue_is_independent_of_partitioning_and_input_order(spark, mix):
    settings = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings_applied(spark, settings):
        assert collect_multiset(
            plan_mix(documents(spark, ROWS[::-1]), (5, 2, 1), 1.5, 2).queue
        ) == collect_multiset(mix.queue)


def test_edge_case_rows_with_named_weights_and_budget_exceeding_corpus(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    mix = plan_mix(
        docs, {"books": 3, None: 1, "absent": 9}, budget_share=10, max_epochs=2
    )
    expected_sizes = Counter(
        (doc_id, len(split_words(text)))
        for doc_id, text in deduplicate_documents(EDGE_CASE_ROWS)
    )
    assert collect_multiset(mix.usage().select("doc_id", "size")) == expected_sizes
    eligible_rows = [
        row
        for row in dict.fromkeys(EDGE_CASE_ROWS)
        if row[3] in ("books", None) and split_words(row[1])
    ]
    assert collect_multiset(mix.rows(docs)) == collect_multiset(
        documents(spark, 2 * eligible_rows)
    )


def test_empty_table(spark):
    assert collect_rows(plan_mix(documents(spark, []), (1,)).usage()) == []

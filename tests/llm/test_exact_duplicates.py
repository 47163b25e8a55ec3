"""Tests for exact deduplication within a batch, across batches and after reopening the digest index."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from rollbook.llm import queries, sql
from rollbook.llm.exact_duplicates import DigestIndex, digest_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    read_sample_rows,
)
from tests.support import to_arrow_table, assert_same_rows, collect_multiset, run_sql

DUPLICATE_ROWS = [
    (-1, "ab c"),
    (-2, "a\tb\nc"),
    (-3, "a b c"),
    (-4, "ABC"),
    (-5, "a\u00a0bc"),
    (-6, None),
    (-7, ""),
    (-8, "\x0b"),
    (-9, "xy"),
    (-10, "x" + " " * 5_000 + "y"),
    (-11, "\U0001f393é"),
    (-12, "\U0001f393 é"),
]


@pytest.mark.parametrize("filled", [True, False])
def test_query_matches_reference_sql(spark, tmp_path, filled):
    rows = (
        DUPLICATE_ROWS + read_sample_rows("documents", "doc_id", "text")
        if filled
        else []
    )
    pq.write_table(
        to_arrow_table("doc_id long, text string", rows), tmp_path / "documents.parquet"
    )
    assert_same_rows(
        queries.exact_copies(spark, str(tmp_path)),
        run_sql(sql.EXACT_COPIES, str(tmp_path)),
    )


def test_groups_duplicates_in_edge_case_rows(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    digests = digest_documents(documents(spark, EDGE_CASE_ROWS))
    index.admit(digests)
    duplicate_groups = index.resolve(digests).filter("group_size > 1 OR NOT kept")
    assert collect_multiset(
        duplicate_groups.select("doc_id", "keep_id", "group_size", "kept")
    ) == Counter(
        [
            (1, 3, 4, False),
            (2, 3, 4, False),
            (3, 3, 4, True),
            (None, 3, 4, False),
            (6, 6, 2, True),
        ]
    )


def test_index_persists_after_drop_table_and_is_not_shuffled(spark, tmp_path):
    folder = tmp_path / "it's an index"
    first_batch = documents(
        spark, [(5, "old"), (None, "old"), (6, "other"), (6, "other")]
    )
    deduplicated = DigestIndex(spark, str(folder), buckets=3).deduplicate(first_batch)
    assert collect_multiset(deduplicated) == collect_multiset(
        documents(spark, [(5, "old"), (6, "other")])
    )
    for table in spark.catalog.listTables(pattern="digests_*_3"):
        spark.sql(f"DROP TABLE {table.name}")

    index = DigestIndex(spark, str(folder), buckets=50)
    second_batch = documents(spark, [(1, "o l d"), (2, "new"), (3, "new")])
    for _ in range(2):
        assert collect_multiset(index.deduplicate(second_batch)) == collect_multiset(
            documents(spark, [(2, "new")])
        )
    digests_by_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in folder.glob("rows/*.parquet")
    ]
    assert all(digests == sorted(digests) for digests in digests_by_file)
    assert sorted(sum(digests_by_file, [])) == sorted(
        sha256(text).hexdigest() for text in (b"old", b"other", b"new")
    )

    plan = get_executed_plan(index.table.unknown(digest_documents(second_batch)))
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "3 out of 3" in plan
    assert plan.count("Exchange") == 1

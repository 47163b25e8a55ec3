"""Tests for shard balance, slot assignment and edge cuts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from zlib import crc32

from pyspark.sql import functions as F

from rollbook.llm import queries
from rollbook.llm.sharding import assign_shards, shard_documents, write_shards
from rollbook.session import settings_applied
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_sample_rows
from tests.support import collect_multiset, data_dir, collect_rows


def assert_balanced(rows: list, num_shards: int) -> None:
    """Assert that (slot, shard) pairs form a round-robin layout: contiguous slots and shard sizes at most one apart."""
    assert sorted((row.slot, row.shard) for row in rows) == [
        divmod(i, num_shards) for i in range(len(rows))
    ]


def test_sample_table_colocates_duplicate_texts_regardless_of_partitioning(spark):
    text_by_doc_id = dict(read_sample_rows("documents", "doc_id", "text"))
    rows = queries.shard_layout(spark, data_dir("sf0.001")).collect()
    assert_balanced(rows, 16)
    shards_by_text = defaultdict(set)
    for row in rows:
        text = text_by_doc_id[row.doc_id].encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(text) + 1,
            crc32(text),
            "rows",
            None,
        )
        shards_by_text[text].add(row.shard)
    assert len(shards_by_text) < len(rows) == len(text_by_doc_id)
    assert all(len(shards) == 1 for shards in shards_by_text.values())

    settings = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings_applied(spark, settings):
        assert sorted(
            queries.shard_layout(spark, data_dir("sf0.001")).collect()
        ) == sorted(rows)


def test_swapping_rows_between_full_shards_reduces_edge_cut(spark, table):
    rng = random.Random(0)
    edges = [
        (node, node - node % 60 + rng.randrange(60))
        for node in range(180)
        for _ in range(2)
    ]
    docs = documents(spark, [(node, f"text {node}") for node in range(180)])
    edges_df = table("a long, b long", [*edges, (1, None), (2, 999)])
    cut_sizes = []
    for num_passes in (0, 3):
        rows = assign_shards(docs, 3, edges_df, num_passes).collect()
        assert_balanced(rows, 3)
        shard_by_doc_id = {row.doc_id: row.shard for row in rows}
        cut_sizes.append(
            sum(shard_by_doc_id[a] != shard_by_doc_id[b] for a, b in edges)
        )
    assert cut_sizes[1] < 0.6 * cut_sizes[0]


def test_shards_stay_balanced_with_edge_case_rows_and_oversized_group(spark, tmp_path):
    docs = documents(
        spark, EDGE_CASE_ROWS + [(100 + i, "a very common text") for i in range(25)]
    )
    write_shards(shard_documents(docs, 4), str(tmp_path / "shards"))
    sharded_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_multiset(sharded_df.drop("shard", "slot")) == collect_multiset(
        docs.drop("shard", "slot")
    )
    rows = sharded_df.collect()
    assert_balanced(rows, 4)
    assert (
        max(
            Counter(
                row.shard for row in rows if row.text == "a very common text"
            ).values()
        )
        >= 8
    )


def test_rows_with_same_id_and_text_preserve_other_columns(table):
    rows = [
        (1, "a", "web", "x"),
        (1, "a", "books", "x"),
        (1, "a", "web", "y"),
        (1, "a", "web", "y"),
    ]
    rows += [
        (None, None, "null", None),
        (None, None, None, None),
        (None, "", None, None),
    ]
    docs = table("doc_id long, text string, source string, row_hash string", rows)
    docs = docs.withColumn("tags", F.create_map(F.lit("source"), "source"))
    sharded_df = shard_documents(docs, 2)
    assert collect_multiset(
        sharded_df.drop("tags", "shard", "slot")
    ) == collect_multiset(docs.drop("tags"))
    assert_balanced(sharded_df.collect(), 2)


def test_more_shards_than_rows(spark):
    assert collect_rows(
        assign_shards(documents(spark, [(1, None)]), 5).drop("text_hash")
    ) == [(1, 0, 0, 0, 0)]

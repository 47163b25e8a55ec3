"""End-to-end tests for the corpus pipeline on injected, edge-case and empty input."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from rollbook.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    read_sample_rows,
    split_words,
)
from tests.support import to_arrow_table, collect_multiset, data_dir, collect_rows


def test_each_stage_processes_previous_stage_output(spark):
    sample = read_sample_rows("documents", "doc_id", "text", "lang", "source")
    items = [text for _, text in read_sample_rows("benchmark", "item_id", "text")]
    contaminated_ids = {
        100 + row[0]
        for row in sample
        if any(item.lower() in row[1].lower() for item in items)
    }
    duplicate = (900, f"  {sample[0][1]}\n", *sample[0][2:])
    stage_dfs = [
        documents(
            spark,
            [
                *EDGE_CASE_ROWS,
                *((100 + doc_id, *rest) for doc_id, *rest in sample),
                duplicate,
            ],
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir("sf0.001"))))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    stage_rows = [collect_multiset(df.drop("shard", "slot")) for df in stage_dfs]
    assert all(
        set(current) <= set(previous)
        for previous, current in zip(stage_rows, stage_rows[1:])
    )
    raw, identified, unique, clean, mixed, _ = (
        Counter(row[0] for row in rows.elements()) for rows in stage_rows
    )

    assert {1, 2, 3, 9} <= set(raw - identified) <= {row[0] for row in EDGE_CASE_ROWS}
    assert (identified[6], unique[6], unique[100], unique[900]) == (2, 1, 1, 0)
    assert set(unique - clean) == contaminated_ids & set(unique) != set()
    clean_sizes, mixed_sizes = (
        [len(split_words(row[1])) for row in rows.elements()]
        for rows in stage_rows[3:5]
    )
    assert max(stage_rows[4].values()) == 2
    assert 0 <= 1.5 * sum(clean_sizes) - sum(mixed_sizes) < max(clean_sizes)
    assert stage_rows[-1] == stage_rows[-2]
    shard_assignments = collect_rows(stage_dfs[-1].select("slot", "shard"))
    assert sorted(shard_assignments) == [
        divmod(index, 16) for index in range(mixed.total())
    ]


def test_empty_tables(spark, tmp_path):
    pq.write_table(to_arrow_table(DOCUMENT_SCHEMA, []), tmp_path / "documents.parquet")
    pq.write_table(
        to_arrow_table("item_id long, text string", []), tmp_path / "benchmark.parquet"
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, collect_rows(result)) == (
        ["doc_id", "text", "lang", "source", "shard", "slot"],
        [],
    )

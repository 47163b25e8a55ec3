"""Data skew tests on synthetic tables where one text, source and host account for a third of the rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm import queries
from rollbook.llm.documents import fetch_documents, doc_key_columns
from rollbook.session import settings_applied
from tests.support import collect_multiset

ROWS, HOT = 120_000, 40_000


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("hot")
    name_expr = "if(id % 3 = 1, 'common', concat('name', id))"
    df = spark.range(ROWS).selectExpr("id", f"{name_expr} AS name")
    df.selectExpr("id AS doc_id", "name AS text", "name AS source").write.parquet(
        f"{path}/documents.parquet"
    )
    html = F.concat("name", F.lit('<a href="http://spam.net/">'))
    pages = df.select("id", F.format_string("http://%s.test/", "name"), html)
    pages.toDF("page_id", "url", "html").write.parquet(f"{path}/pages.parquet")
    return str(path)


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings_applied(spark, settings):
        yield


def collect_and_assert_balanced(
    df: DataFrame, *expressions: str, tasks: int = 8
) -> Counter:
    """Assert that no output partition is skewed, then return the expression values as a multiset."""
    rows = df.selectExpr("spark_partition_id() AS task", *expressions).toArrow()
    assert max(collect_multiset(rows.select(["task"])).values()) < 1.28 * ROWS / tasks
    return collect_multiset(rows.drop_columns("task"))


def test_exact_duplicates(spark, folder):
    actual = collect_and_assert_balanced(
        queries.exact_copies(spark, folder), "group_size", "kept", "keep_id = 1"
    )
    assert actual == {
        (1, True, False): ROWS - HOT,
        (HOT, True, True): 1,
        (HOT, False, True): HOT - 1,
    }


def test_near_duplicates(spark, folder):
    actual = collect_and_assert_balanced(
        queries.simhash_components(spark, folder),
        "component_id = if(doc_id % 3 = 1, 1, doc_id)",
    )
    assert actual == {(True,): ROWS}


def test_source_mix_with_skewed_source_sizes(spark, folder):
    actual = collect_and_assert_balanced(queries.source_mix(spark, folder), "taken")
    assert sum(
        words * count for (words,), count in actual.items()
    ) == 1.5 * ROWS and max(actual) == (2,)


def test_shards_are_balanced(spark, folder):
    layout = queries.shard_layout(spark, folder)
    shard_counts = collect_and_assert_balanced(
        layout, "shard", "doc_id % 3 = 1", tasks=spark.sparkContext.defaultParallelism
    )
    assert all(
        shard_counts[shard, True] + shard_counts[shard, False] == ROWS / 16
        for shard in range(16)
    )
    assert max(shard_counts[shard, True] for shard in range(16)) == ROWS / 16


def test_fetch_documents_with_skewed_join_key(spark, folder):
    source_df = spark.read.parquet(f"{folder}/documents.parquet")
    docs = source_df.selectExpr(
        "if(text = 'common', NULL, doc_id) AS doc_id", "text", "doc_id AS slot"
    )
    fetched = fetch_documents(
        docs, docs.select(*doc_key_columns(), "slot"), skewed=True
    )
    assert collect_and_assert_balanced(fetched, "slot", "text = 'common'") == Counter(
        (slot, slot % 3 == 1) for slot in range(ROWS)
    )


def test_hosts_are_allowed_when_all_link_to_same_blocked_host(spark, folder):
    actual = collect_and_assert_balanced(
        queries.url_verdicts(spark, folder), "verdict", "distrust"
    )
    assert actual == {("allow", 0.85 / (ROWS - HOT + 1)): ROWS}


def test_duplicate_pages_become_revisit_records(spark, folder):
    actual = collect_and_assert_balanced(
        queries.archived_pages(spark, folder), "record_type", "refers_to"
    )
    assert actual == {
        ("response", None): ROWS - HOT + 1,
        ("revisit", ROWS - 2): HOT - 1,
    }

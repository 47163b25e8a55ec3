"""Test generic operators against brute-force results, with low thresholds to exercise the large-data code paths."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from rollbook.analytics import sql as analytics_sql
from rollbook.analytics.contacts import trace_contacts
from rollbook.analytics.courses import compute_course_overlaps
from rollbook.analytics.facts import attendance_facts
from rollbook.analytics.trace import grouped_presence
from rollbook.operators import pairs
from rollbook.operators.components import connected_components
from rollbook.operators.report import (
    aggregate_by_course,
    find_report_hot_keys,
    to_mark_counts,
    compute_weekly_counts,
    join_course_ids,
)
from rollbook.operators.sequences import add_row_positions
from rollbook.operators.similarity import find_one_edit_pairs
from rollbook.operators.skew import (
    SALT_COLUMN,
    HotKeys,
    transform_per_key,
    repeated_join,
    salted_join,
    with_group_aggregates,
)
from rollbook.quality import sql as quality_sql
from rollbook.quality.names import find_matching_students
from rollbook.session import settings_applied
from rollbook.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_multiset,
    collect_rows,
    run_sql,
    shuffle_sizes,
)


@pytest.fixture
def as_on_a_cluster(spark):
    """Use multiple shuffle partitions and disable AQE partition coalescing and automatic broadcast joins."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings_applied(spark, settings):
        yield


def get_max_partition_share(df) -> float:
    partition_sizes = Counter(collect_rows(df.select(F.spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 0, a third are null, and the rest are unique."""
    return spark.range(90_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(spark, skewed, how):
    lookup_df = (
        spark.range(40_000)
        .union(spark.range(1))
        .selectExpr("id AS key", "-id AS found")
    )
    hot_keys = HotKeys.find(skewed, "key")
    assert list(hot_keys.rows) == [0]
    joined_df = salted_join(skewed, lookup_df, ["key"], hot_keys, how)
    assert collect_multiset(joined_df) == collect_multiset(
        skewed.join(lookup_df, "key", how)
    )
    assert get_max_partition_share(joined_df) < 0.15


@pytest.mark.usefixtures("as_on_a_cluster")
def test_repeated_join_matches_plain_join_on_every_call(spark, skewed):
    with repeated_join(skewed, ["key"], HotKeys.find(skewed, "key")) as join:
        for num_keys in (0, 1, 100):
            lookup_df = spark.range(num_keys).selectExpr("id AS key", "-id AS found")
            assert collect_multiset(join(lookup_df)) == collect_multiset(
                skewed.join(lookup_df, "key")
            )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_group_aggregates_are_exact_and_partitions_are_balanced(skewed):
    result = with_group_aggregates(
        skewed.dropna(), ["key"], size=(F.sum, F.lit(1)), last=(F.max, "id")
    )
    expected = {
        (0, 30_000, 89_997): 30_000,
        **{(key, 1, key): 1 for key in range(1, 90_000, 3)},
    }
    assert collect_multiset(result.drop("id")) == expected
    assert get_max_partition_share(result) < 0.15


@pytest.mark.usefixtures("as_on_a_cluster")
def test_large_group_rows_are_numbered_across_partitions(skewed):
    numbered_df = add_row_positions(skewed.dropna().repartition(3), ["key"], ["id"])
    rows = collect_rows(numbered_df.withColumn("task", F.spark_partition_id()))
    assert all(
        position == (0 if key else row_id // 3) for key, row_id, position, _ in rows
    )
    assert len({partition_id for key, *_, partition_id in rows if key == 0}) > 2


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "hot", [["E0", "EG", "C0", "S0", "A1"], [f"E{n}" for n in range(1, 1001)]]
)
def test_results_are_independent_of_hot_key_selection(
    spark, awkward_dir, monkeypatch, hot
):
    monkeypatch.setattr(
        HotKeys,
        "find",
        lambda _, column, *args: HotKeys(column, dict.fromkeys(hot, 10**9)),
    )
    assert_same_rows(
        grouped_presence(spark, awkward_dir),
        run_sql(analytics_sql.GROUPED_PRESENCE, awkward_dir),
    )
    assert_same_rows(
        attendance_facts(spark, awkward_dir),
        run_sql(analytics_sql.ATTENDANCE_FACTS, awkward_dir),
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_transform_per_key_distributes_hot_key_across_partitions(skewed):
    def count_rows_per_partition(df):
        return (
            df.distinct()
            .withColumn("task", F.spark_partition_id())
            .groupBy("key", "task")
            .count()
        )

    counts = (
        transform_per_key(skewed.union(skewed), "key", count_rows_per_partition)
        .toArrow()["count"]
        .to_pylist()
    )
    assert sum(counts) == 90_000 and max(counts) < 5_000


def test_many_to_many_join_multiplies_counts_without_row_explosion(spark, table):
    guest_df = spark.range(200_000).withColumn("enrollment_id", F.lit("guest"))
    attendance = guest_df.selectExpr(
        "*", "1 AS semester_id", "1 AS week_id", "id % 2 AS is_present"
    )
    counts = compute_weekly_counts(
        attendance,
        guest_df.withColumn("course_id", F.lit("c")),
        table("courses", [("c", "Botany")]),
    )
    assert collect_rows(counts) == [(1, 1, "Botany", 200_000**2, 200_000**2 // 2)]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("courses", [1, 10_000])
def test_report_join_balances_hot_enrollment_regardless_of_course_count(spark, courses):
    guest_id = F.lit("guest").alias("enrollment_id")
    attendance = spark.range(40_000).select("id", guest_id)
    attendance = attendance.selectExpr(
        "*", "1 semester_id", "id % 5 week_id", "true is_present"
    )
    enrollments = spark.range(courses).select(guest_id, F.col("id").alias("course_id"))
    attendance_hot_keys, enrollment_hot_keys = find_report_hot_keys(
        attendance, enrollments
    )
    mark_counts = to_mark_counts(attendance_hot_keys.spread(attendance), [SALT_COLUMN])
    assert (
        get_max_partition_share(
            join_course_ids(
                mark_counts, enrollments, (), attendance_hot_keys, enrollment_hot_keys
            )
        )
        < 0.2
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_unlisted_keys_are_salted_when_hot_key_list_is_full(spark, skewed):
    capped_hot_keys = HotKeys("key", dict.fromkeys(range(-1_000, 0), 10**9))
    assert (
        get_max_partition_share(
            salted_join(skewed, spark.range(1).toDF("key"), ["key"], capped_hot_keys)
        )
        < 0.2
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_tile_pairs_are_balanced_across_partitions(spark, table):
    tiles_df = pairs.tiles(
        spark.range(4_000).selectExpr("id % 2 AS name", "id"),
        "name",
        "id",
        tile_size=50,
    )
    within_group_pairs = pairs.pair_tiles_within_groups(tiles_df, "name")
    cross_group_pairs = pairs.pair_tiles_across_groups(
        tiles_df, "name", table("a long, b long", [(0, 1)])
    )
    assert (within_group_pairs.count(), cross_group_pairs.count()) == (40 * 41, 40 * 40)
    assert (
        get_max_partition_share(within_group_pairs) < 0.16
        and get_max_partition_share(cross_group_pairs) < 0.3
    )


@pytest.mark.parametrize("last_links", [0, 50])
def test_connected_components_of_long_chain_star_and_pair(table, last_links):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1050)),
        (-1, -2),
        (-2, -1),
        (-9, -9),
    ]
    nodes_by_component: dict[int, set[int]] = {}
    for node, component in collect_rows(
        connected_components(table("a long, b long", edges), last_links)
    ):
        nodes_by_component.setdefault(component, set()).add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {-1, -2},
        set(range(1000, 1050)),
        set(chain),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def differ_by_one_edit(shorter: str, longer: str) -> bool:
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


@pytest.mark.parametrize("block_length", [1, 2, 3, 256])
def test_finds_each_pair_at_edit_distance_one_exactly_once(table, block_length):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("aé\U0001f393", repeat=length)
    ]
    actual = collect_rows(
        find_one_edit_pairs(table("text string", zip(texts * 2)), block_length)
    )
    expected = [pair for pair in combinations(texts, 2) if differ_by_one_edit(*pair)]
    assert sorted(map(sorted, actual)) == sorted(map(sorted, expected))


def test_pairs_are_independent_of_tile_size(spark, awkward_dir):
    overlaps = compute_course_overlaps(
        read_table(spark, awkward_dir, "enrollments"), tile_size=2
    )
    assert_same_rows(overlaps, run_sql(analytics_sql.COURSE_OVERLAP, awkward_dir))
    matches = find_matching_students(
        read_table(spark, awkward_dir, "students"), tile_size=2
    )
    assert_same_rows(matches, run_sql(quality_sql.STUDENT_NAME_MATCHES, awkward_dir))


def test_trace_contacts_traverses_shared_sessions_from_index_case(table):
    # Student n attends weeks n and n + 1. Week 65 maps to the same bitmask bit as week 1 but is a different session.
    attendance_rows = [
        ("a", f"e{n}", 1, week, 1) for n in range(1, 8) for week in (n, n + 1)
    ]
    attendance_rows += [
        ("a", "e8", 1, 65, 1),
        ("a", "e9", 1, 1, 0),
        ("a", "e9", 2, 1, 1),
    ]
    enrollments = table("enrollments", [(f"e{n}", f"s{n}", "c") for n in range(1, 10)])
    index_cases = table("semester_id long, student_id string", [(1, "s2")])
    result = trace_contacts(
        table("attendance", attendance_rows), enrollments, index_cases
    )
    assert sorted(collect_rows(result)) == [
        (1, f"s{n}", "s2", abs(n - 2)) for n in range(1, 8)
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_key_used_once_per_site_is_not_replicated_in_shuffle(spark):
    sites = spark.range(5_000).selectExpr("id AS folder", "'e1' AS enrollment_id")
    mark_counts = sites.selectExpr(
        "*", "1L AS semester_id", "1L AS week_id", "2L AS marks"
    )
    enrollments = sites.withColumn("course_id", F.lit("c1"))
    courses = enrollments.select(
        "folder", "course_id", F.lit("Botany").alias("course_name")
    )
    with shuffle_sizes(spark) as shuffle_counts:
        counts = collect_multiset(
            aggregate_by_course(mark_counts, enrollments, courses, ["folder"])
        )
    assert counts == {(site, 1, 1, "Botany", 2): 1 for site in range(5_000)}
    assert max(shuffle_counts) <= 5_000


@pytest.mark.usefixtures("as_on_a_cluster")
def test_site_specific_hot_key_is_salted_within_that_site(spark):
    df = spark.range(60_000).selectExpr(
        "greatest(id - 50000, 0) AS site", "'guest' AS key", "id"
    )
    lookup_df = spark.range(10_000).selectExpr("int(id) AS site", "'guest' AS key")
    hot_keys = HotKeys.find(df, "key", within=["site"])
    joined_df = salted_join(df, lookup_df, ["site", "key"], hot_keys)
    assert len(hot_keys.rows) == 1 and collect_multiset(joined_df) == collect_multiset(
        df
    )
    assert get_max_partition_share(joined_df) < 0.2


def test_hot_key_estimates_are_deterministic(skewed):
    estimates = [HotKeys.find(skewed, "key", 200).rows for _ in range(3)]
    assert list(estimates[0]) == [0] and estimates[0] == estimates[1] == estimates[2]

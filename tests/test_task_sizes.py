"""Tests that larger tables produce more tasks rather than larger ones, using a low target partition size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from rollbook.models.risk import predict_absence_risk
from rollbook.operators import skew
from rollbook.operators.layers import ods_attendance
from rollbook.quality.keys import find_duplicate_keys
from rollbook.quality.marks import find_weeks_with_multiple_marks
from rollbook.quality.profile import profile_table
from rollbook.session import settings_applied
from tests.support import collect_multiset, shuffle_sizes, stages_run


@pytest.fixture(autouse=True)
def small_partitions(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_PARTITION", 5_000)


@pytest.fixture
def marks(spark):
    """Return one present and one absent mark for each of 30,000 enrollments. Each pair shares a week and attendance ID."""
    key_exprs = "string(id div 2) AS attendance_id", "string(id div 2) AS enrollment_id"
    return spark.range(60_000).selectExpr(
        *key_exprs, "1L AS semester_id", "1L AS week_id", "id % 2 AS is_present"
    )


def get_max_partition_rows(df) -> int:
    return max(collect_multiset(df.select(F.spark_partition_id())).values())


def test_multiple_marks_check_keeps_partitions_small(marks):
    weeks_df = find_weeks_with_multiple_marks(marks)
    assert collect_multiset(weeks_df.drop("enrollment_id")) == {
        (1, 1, 2, 1, 1, True): 30_000
    }
    assert get_max_partition_rows(weeks_df) < 5_000


def test_duplicate_key_check_keeps_partitions_small(marks):
    duplicate_keys_df = find_duplicate_keys(marks, "attendance_id")
    assert collect_multiset(duplicate_keys_df.drop("key_value")) == {
        (2, 2, "is_present"): 30_000
    }
    assert get_max_partition_rows(duplicate_keys_df) < 5_000


def test_unique_keys_are_filtered_out_before_hash_aggregation(spark, capsys):
    students_df = spark.range(3_001).selectExpr(
        "string(id % 3000) AS student_id", "string(id) AS student_name"
    )
    duplicate_keys_df = find_duplicate_keys(students_df, "student_id")
    duplicate_keys_df.explain()
    plan = capsys.readouterr().out
    assert collect_multiset(duplicate_keys_df) == {("0", 2, 2, "student_name"): 1}
    assert (
        plan.index("HashAggregate")
        < plan.index("Filter (rows_of_key")
        < plan.index("Exchange")
    )


def test_report_mark_deduplication_keeps_partitions_small(marks):
    salted_df = skew.HotKeys.find(marks, "enrollment_id").spread(marks)
    assert collect_multiset(salted_df.drop(skew.SALT_COLUMN)) == collect_multiset(marks)
    assert get_max_partition_rows(ods_attendance(salted_df)) < 10_000


def test_profile_value_counts_keep_tasks_small(spark, marks):
    with stages_run(spark) as stages:
        column_profiles = collect_multiset(profile_table(marks))
    assert (
        "attendance_id",
        60_000,
        0,
        30_000,
        "0",
        "9999",
        5,
        "0",
        2,
    ) in column_profiles
    assert ("is_present", 60_000, 0, 2, "0", "1", 1, "0", 30_000) in column_profiles
    assert (
        max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages) < 10_000
    )


def test_risk_model_shuffles_weekly_rows_only_once(spark):
    period_exprs = "id div 12 % 4 AS semester_id", "id % 12 AS week_id"
    marks_df = spark.range(48_000).selectExpr(
        "id div 12 AS enrollment_id", *period_exprs, "id % 5 AS is_present"
    )
    enrollments_df = spark.range(4_000).selectExpr(
        "id AS enrollment_id", "id div 8 AS student_id", "'c' AS course_id"
    )
    with settings_applied(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), shuffle_sizes(spark) as shuffle_row_counts:
        risk_in_range = collect_multiset(
            predict_absence_risk(marks_df, enrollments_df).select(
                F.col("risk").between(0, 1)
            )
        )
    assert risk_in_range == {(True,): 12_000}
    assert sum(shuffle_row_counts) < 2 * 48_000

"""Test physical plan properties that cannot be verified from query results on small datasets."""

from __future__ import annotations

import re

import pytest

from rollbook import catalog
from rollbook.session import settings_applied
from rollbook.sources import csv_files
from rollbook.sources.scratch import materialize
from tests.support import collect_multiset, data_dir

QUERIES = catalog.queries()


@pytest.fixture
def plan_of(spark, capsys):
    """Return a helper that captures a query's physical plan, with auto-broadcast disabled to simulate large tables."""

    def explain_query(name: str) -> str:
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with settings_applied(spark, settings):
            QUERIES[name](spark, data_dir("sf0.001")).explain()
        return capsys.readouterr().out

    return explain_query


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize(
    "name",
    [
        "attendance_rollup",
        "csv_scan",
        "course_overlap",
        "student_name_matches",
        "student_semester_attendance",
    ],
)
def test_plan_has_no_cross_join_python_udf_single_partition_or_broadcast(plan_of, name):
    assert not re.findall(
        "Cartesian|NestedLoop|Python|MapInArrow|SinglePartition|Broadcast",
        plan_of(name),
    )


def test_report_shuffles_unskewed_attendance_once_for_deduplication_and_join(plan_of):
    plan = plan_of("grouped_presence")
    (attendance_scan,) = find_file_scans(plan, "attendance")
    join_subplan = plan[
        plan.index("SortMergeJoin [enrollment_id") : plan.index(attendance_scan)
    ]
    assert join_subplan.count("Exchange") == 1
    assert all(
        "IsNotNull(course_name)" in scan for scan in find_file_scans(plan, "courses")
    )


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    (scan,) = find_file_scans(plan_of("cohort_retention"), "attendance")
    assert "attendance_id" not in scan and "week_id" not in scan
    assert "IsNotNull(semester_id)" in scan


def test_lowest_attended_courses_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", plan_of("lowest_attended_courses")
    )


def test_csv_fields_are_parsed_in_single_codegen_stage(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    for module in ("csv_files", "scratch"):
        monkeypatch.setattr(
            f"rollbook.sources.{module}.materialize", explain_and_materialize
        )
    (tmp_path / "marks.csv").write_text('"note",week_id\n"a,""b""","1"\n"NA",2\nc"d\n')
    parsed = csv_files.parse_csv(spark, str(tmp_path / "marks.csv"))
    assert collect_multiset(parsed.table) == {
        ('a,"b"', 1): 1,
        (None, 2): 1,
        ('c"d', None): 1,
    }
    assert (parsed.rows, parsed.nulls) == (3, {"note": 1, "week_id": 1})
    codegen_markers = re.findall(
        r"(\*\(1\) )?(?:Project|Filter|CollectMetrics) ", capsys.readouterr().out
    )
    assert codegen_markers and all(codegen_markers)

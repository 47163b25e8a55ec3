"""Boundary tests for each rule, with expected results calculated by hand independently of the rule's SQL."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from rollbook.analytics.weekly import (
    compute_subtotals,
    detect_attendance_drops,
    compute_weekly_trends,
    find_lowest_attended_courses,
)
from rollbook.drops.deliveries import classify_file_states
from rollbook.drops.successive import detect_header_changes, find_duplicate_deliveries
from rollbook.entities import ENROLLMENTS
from rollbook.plans.history import build_validity_periods
from rollbook.quality.changes import find_changed_keys, count_weekly_changes
from rollbook.quality.marks import (
    reconcile_marks,
    compute_null_flag_rates,
    find_weeks_with_multiple_marks,
    find_unmarked_enrollments,
)
from rollbook.quality.profile import profile_table
from tests.awkward import START
from tests.support import collect_multiset

COUNTS_SCHEMA = (
    "semester_id long, week_id long, course_name string, marks long, present_marks long"
)


def timestamp_at_day(days: int) -> datetime:
    return START + timedelta(days=days)


def build_listing_and_records(table, lines_by_path: dict[str, list[str]]) -> tuple:
    """Build the listing and records DataFrames for files delivered on consecutive days."""
    listing = [
        (path, timestamp_at_day(day), 9) for day, path in enumerate(lines_by_path)
    ]
    records = [
        (path, line_number, line)
        for path, lines in lines_by_path.items()
        for line_number, line in enumerate(lines)
    ]
    return table("drop_files", listing), table("drop_records", records)


def test_attendance_drop_requires_at_least_25_points_and_10_marks(table):
    baseline_rows = [(1, week, "Art", 20, 15) for week in range(1, 5)]
    low_attendance_rows = [
        (1, 5, "Art", 10, 5),
        (1, 6, "Art", 10_000, 5_001),
        (1, 7, "Art", 9, 0),
    ]
    two_week_rows = [(2, 1, "Art", 10, 10), (2, 2, "Art", 10, 5)]
    assert collect_multiset(
        detect_attendance_drops(
            table(COUNTS_SCHEMA, baseline_rows + low_attendance_rows + two_week_rows)
        )
    ) == Counter([(1, 5, "Art", 10, 50.0, 75.0), (2, 2, "Art", 10, 50.0, 75.0)])


def test_lowest_attended_courses_require_10_marks_and_break_ties_by_size_then_name(
    table,
):
    counts = [
        (1, 1, "few", 9, 0),
        (1, 1, "a", 10, 5),
        (1, 1, "Z", 10, 5),
        (1, 1, "large", 20, 10),
        (1, 1, "ok", 10, 6),
    ]
    assert collect_multiset(
        find_lowest_attended_courses(table(COUNTS_SCHEMA, counts), places=3)
    ) == Counter(
        [
            (1, 1, 1, "large", 20, 50.0),
            (1, 1, 2, "Z", 10, 50.0),
            (1, 1, 3, "a", 10, 50.0),
        ]
    )


def test_moving_rate_uses_week_range_and_lag_uses_previous_row(table):
    counts = [(1, 0, "Art", 2, 2), (1, 2, "Art", 6, 0), (1, 5, "Art", 2, 1)]
    assert collect_multiset(
        compute_weekly_trends(table(COUNTS_SCHEMA, counts))
    ) == Counter(
        [
            (1, 0, "Art", 100.0, None, 1.0, 1.0),
            (1, 2, "Art", 0.0, 100.0, 0.25, 0.25),
            (1, 5, "Art", 50.0, 0.0, 0.5, 0.3),
        ]
    )


def test_subtotals_are_weighted_by_mark_count(table):
    rows = collect_multiset(
        compute_subtotals(
            table(COUNTS_SCHEMA, [(1, 1, "Art", 1, 1), (1, 1, "Law", 31, 0)])
        )
    )
    assert rows.total() == 12
    assert {row[3:] for row in rows if row[2] is None} == {(32, 1, 3.12)}


def test_unmarked_enrollments_are_reported_when_at_least_half_of_class_is_marked(table):
    marked_ids_by_week = {1: "abcd", 2: "aab", 3: "a", None: "x"}
    marks_df = table(
        "attendance",
        [
            ("m", enrollment_id, 1, week, 0)
            for week, ids in marked_ids_by_week.items()
            for enrollment_id in ids
        ],
    )
    enrollments_df = table(
        "enrollments", [(enrollment_id, None, "c") for enrollment_id in "abcdx"]
    )
    assert collect_multiset(
        find_unmarked_enrollments(marks_df, enrollments_df)
    ) == Counter([("c", 1, 2, "c", 4, 2), ("c", 1, 2, "d", 4, 2)])


def test_multiple_marks_check_ignores_exact_duplicates_and_flags_null_vs_absent_conflict(
    table,
):
    marks = [("a", "e", 1, 1, 1)] * 2 + [("b", "e", 1, 2, 1), ("b", "e", 1, 2, 2)]
    marks += [("c", "e", 1, 3, 0), ("d", "e", 1, 3, None)]
    assert collect_multiset(
        find_weeks_with_multiple_marks(table("attendance", marks))
    ) == Counter([("e", 1, 2, 2, 1, 0, False), ("e", 1, 3, 2, 2, 1, True)])


def test_all_marks_are_reconciled_and_null_flags_determine_rate_bounds(table):
    enrollments_df = table(
        "enrollments",
        [("two", "s", "c"), ("two", "t", "c"), ("lost", "s", "?"), ("anon", "s", "n")],
    )
    courses_df = table("courses", [("c", "Art"), ("n", None)])
    flags = [
        ("two", 1),
        ("two", 1),
        ("two", 0),
        ("two", None),
        ("two", 2),
        ("lost", 1),
        ("anon", 1),
        (None, 1),
    ]
    marks_df = table(
        "attendance",
        [("m", enrollment_id, 1, None, flag) for enrollment_id, flag in flags],
    )
    assert collect_multiset(
        reconcile_marks(marks_df, enrollments_df, courses_df)
    ) == Counter([(1, 0, 8, 1, 1, 1, 1, 4, 8)])
    assert collect_multiset(
        compute_null_flag_rates(marks_df, enrollments_df, courses_df)
    ) == Counter([(1, 0, "Art", 8, 2, 6 / 8, 4 / 6, 4 / 8)])


def test_reappearing_version_has_two_validity_periods(table):
    course_ids = ["c", "c", None, "c"]
    snapshots_df = table(
        "enrollment_snapshots",
        [
            ("e", "s", course_id, timestamp_at_day(day))
            for day, course_id in enumerate(course_ids)
        ]
        * 2,
    )
    assert collect_multiset(
        build_validity_periods(snapshots_df, ENROLLMENTS.columns)
    ) == Counter(
        [
            ("e", "s", "c", timestamp_at_day(0), timestamp_at_day(2), 2),
            ("e", "s", None, timestamp_at_day(2), timestamp_at_day(3), 1),
            ("e", "s", "c", timestamp_at_day(3), None, 1),
        ]
    )


def test_changed_keys_are_detected_by_comparing_version_sets(table):
    previous_df = table(
        "students",
        [("same", None), ("gone", "a"), ("gone", "b"), ("case", "ann"), ("more", "a")],
    )
    current_df = table(
        "students",
        [("same", None)] * 2
        + [("new", "a"), ("case", "Ann"), ("more", "a"), ("more", "b")],
    )
    assert collect_multiset(
        find_changed_keys(previous_df, current_df, "student_id")
    ) == Counter(
        [
            ("gone", "deleted", 0, 2),
            ("new", "inserted", 1, 0),
            ("case", "changed", 1, 1),
            ("more", "changed", 1, 0),
        ]
    )


def test_moved_mark_counts_as_removed_in_old_week_and_late_in_new_week(table):
    previous_df = table(
        "attendance",
        [
            ("moved", "e", 1, 1, 1),
            ("filled", "e", 1, 2, None),
            ("fixed", "e", 1, 2, None),
        ],
    )
    current_df = table(
        "attendance",
        [("moved", "e", 1, 2, 1), ("filled", "e", 1, 2, 1), ("fixed", "e", 1, 2, 0)],
    )
    assert collect_multiset(count_weekly_changes(previous_df, current_df)) == Counter(
        [(1, 1, 0, 0, 1, 0, None), (1, 2, 2, 1, 0, 1, 2 / 3)]
    )


def test_header_drift_detects_order_and_case_but_ignores_quoting(table):
    headers = ["a,b", '"a",b', "b,a", "B,a,c"]
    input_dfs = build_listing_and_records(
        table, {f"/s/courses_{i}.csv": ["", header] for i, header in enumerate(headers)}
    )
    assert collect_multiset(detect_header_changes(*input_dfs)) == Counter(
        [
            ("/s/courses_2.csv", "/s/courses_1.csv", "", ""),
            ("/s/courses_3.csv", "/s/courses_2.csv", "B,c", "b"),
        ]
    )


def test_duplicate_delivery_check_ignores_blank_lines_but_requires_same_order_and_folder(
    table,
):
    lines_by_path = {
        "/s/courses_9.csv": ["h", "1", "2"],
        "/s/courses_1.csv": ["h", "", "1", "2"],
        "/s/courses_2.csv": ["h", "2", "1"],
        "/t/courses_3.csv": ["h", "1", "2"],
    }
    duplicates_df = find_duplicate_deliveries(
        *build_listing_and_records(table, lines_by_path)
    )
    assert collect_multiset(duplicates_df) == Counter(
        [("/s/courses_1.csv", "/s/courses_9.csv", 3)]
    )


def test_each_file_is_assigned_first_matching_state(table):
    files = {
        "students_1": (1, 9),
        "students_2": (2, 9),
        "courses_1": (1, 9),
        "courses_2": (1, 9),
        "courses_3": (3, 0),
    }
    listing_df = table(
        "drop_files",
        [
            (f"{name}.csv", timestamp_at_day(day), size)
            for name, (day, size) in files.items()
        ],
    )
    processed_files_df = table(
        "processed_files", zip(["students_2.csv", "students_2.csv", "gone.csv"])
    )
    assert collect_multiset(
        classify_file_states(listing_df, processed_files_df)
    ) == Counter(
        [
            ("students_1.csv", "superseded", 0, timestamp_at_day(1)),
            ("students_2.csv", "processed", 2, timestamp_at_day(2)),
            ("courses_1.csv", "superseded", 0, timestamp_at_day(1)),
            ("courses_2.csv", "waiting", 0, timestamp_at_day(1)),
            ("courses_3.csv", "empty", 0, timestamp_at_day(3)),
            ("gone.csv", "vanished", 1, None),
        ]
    )


def test_profile_orders_numbers_by_value_and_text_by_code_point(table):
    rows = [
        (10, "", None),
        (9, "\U0001f393", None),
        (-1, "ｚ", None),
        (9, None, None),
        (10, "ｚ", None),
    ]
    assert collect_multiset(
        profile_table(table("number long, word string, void string", rows))
    ) == Counter(
        [
            ("number", 5, 0, 3, "-1", "10", 2, "9", 2),
            ("word", 5, 1, 3, "", "\U0001f393", 1, "ｚ", 2),
            ("void", 5, 5, 0, None, None, None, None, None),
        ]
    )

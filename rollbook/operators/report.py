"""The weekly attendance report.

Duplicate join keys multiply marks in the report. This fan-out is never materialized: marks and enrollments
carry counts through the joins instead, so the cost stays linear regardless of how often a key repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.entities import PERIOD_COLUMNS, REPORT_KEYS
from rollbook.functions.marks import attendance_pct, period
from rollbook.operators.layers import ods_attendance
from rollbook.operators.skew import SALT_COLUMN, HotKeys, salted_join
from rollbook.session import run_concurrently

_MARK_COUNT_KEYS = ("enrollment_id", *PERIOD_COLUMNS)
# Each enrollment row joins to all of its weeks, so the hot key threshold is much lower than usual.
_HOT_VERSION_THRESHOLD = 400
# Number of weeks pivoted into one row. Must be a power of two; 16 covers a typical semester.
_WEEKS_PER_ROW = 16


def with_default_periods(marks: DataFrame) -> DataFrame:
    """Convert each mark's semester and week to integers, defaulting blanks to 0."""
    return marks.withColumns({name: period(name) for name in PERIOD_COLUMNS})


def filter_named_courses(courses: DataFrame) -> DataFrame:
    """Drop courses with a null name, since the report groups by course name."""
    return courses.filter(F.col("course_name").isNotNull())


def to_mark_counts(
    marks: DataFrame, scope: Sequence[str] = (), **extra_counts: Column
) -> DataFrame:
    """Project ODS marks to enrollment, semester, week and counts: ``marks``, ``present_marks`` and ``extra_counts``."""
    counts = {"marks": F.lit(1), "present_marks": F.col("is_present"), **extra_counts}
    return with_default_periods(marks).select(
        *scope,
        *_MARK_COUNT_KEYS,
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def sum_tallies(tallies: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Sum mark counts to one row per enrollment and week, which makes even a hot enrollment safe to join."""
    return tallies.groupBy(*scope, *_MARK_COUNT_KEYS).agg(
        *(F.sum(name).alias(name) for name in _get_count_columns(tallies, scope))
    )


def aggregate_by_course(
    tallies: DataFrame,
    enrollments: DataFrame,
    courses: DataFrame,
    scope: Sequence[str] = (),
    attendance_hot_keys: HotKeys = HotKeys("enrollment_id"),
    much_listed: HotKeys | None = None,
) -> DataFrame:
    """Sum mark counts per semester, week and course name, given ODS enrollments and courses.

    Marks with no matching enrollment or course are dropped, and courses with the same name are merged.
    ``scope`` lists the columns within which ids are valid, such as the site. ``tallies`` must be pre-aggregated
    or come from marks salted with ``attendance_hot_keys``. ``much_listed`` holds the hot keys of ``enrollments``,
    which are detected if not provided.
    """
    count_columns = _get_count_columns(tallies, scope)
    much_listed = much_listed or find_hot_enrollment_keys(enrollments, scope)
    matched = join_course_ids(
        tallies, enrollments, scope, attendance_hot_keys, much_listed
    )
    totals = (
        F.sum(F.col(name) * F.col("versions")).alias(name) for name in count_columns
    )
    per_course = matched.groupBy(*scope, "course_id", *PERIOD_COLUMNS).agg(*totals)
    return (
        per_course.join(
            filter_named_courses(courses).select(*scope, "course_id", "course_name"),
            [*scope, "course_id"],
        )
        .groupBy(*scope, *REPORT_KEYS)
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )


def join_course_ids(
    tallies: DataFrame,
    enrollments: DataFrame,
    scope: Sequence[str],
    attendance_hot_keys: HotKeys,
    much_listed: HotKeys,
) -> DataFrame:
    """Join mark counts to each ``course_id`` of their enrollment; ``versions`` counts that pair's enrollment rows."""
    join_keys = [*scope, "enrollment_id"]
    version_counts = enrollments.groupBy(*join_keys, "course_id").agg(
        F.count("*").alias("versions")
    )
    if much_listed.rows:
        # A key may be hot on both sides. Pre-aggregating makes the mark counts small enough to be the replicated side.
        return salted_join(
            version_counts, sum_tallies(tallies, scope), join_keys, much_listed
        )
    return salted_join(tallies, version_counts, join_keys, attendance_hot_keys)


def find_hot_enrollment_keys(
    enrollments: DataFrame, scope: Sequence[str] = ()
) -> HotKeys:
    """Find enrollment ids, such as a guest card's, that are shared by very many students or courses.

    Rows are counted within ``scope``, so an id that every site uses once does not cause marks to be replicated.
    """
    return HotKeys.find(enrollments, "enrollment_id", _HOT_VERSION_THRESHOLD, scope)


def find_report_hot_keys(
    attendance: DataFrame, enrollments: DataFrame
) -> list[HotKeys]:
    """Find the hot enrollment ids in ``attendance`` and in ``enrollments``, for `aggregate_by_course`."""
    searches = [
        lambda: HotKeys.find(attendance, "enrollment_id"),
        lambda: find_hot_enrollment_keys(enrollments),
    ]
    return run_concurrently(attendance.sparkSession, lambda search: search(), searches)


def compute_weekly_counts(
    attendance: DataFrame,
    enrollments: DataFrame,
    courses: DataFrame,
    **extra_counts: Column,
) -> DataFrame:
    """Count ``marks`` and ``present_marks`` per semester, week and course name directly from raw tables.

    The marks are fully scanned once, and a single shuffle serves both their deduplication and the join.
    """
    attendance_hot_keys, enrollment_hot_keys = find_report_hot_keys(
        attendance, enrollments
    )
    mark_counts = to_mark_counts(
        ods_attendance(attendance_hot_keys.spread(attendance)),
        [SALT_COLUMN],
        **extra_counts,
    )
    return aggregate_by_course(
        mark_counts,
        enrollments.distinct(),
        courses.distinct(),
        (),
        attendance_hot_keys,
        enrollment_hot_keys,
    )


def compute_weekly_counts_from_ods(
    marks: DataFrame, enrollments: DataFrame, courses: DataFrame
) -> DataFrame:
    """Return the `compute_weekly_counts` result from stored ODS tables, where marks are co-located by enrollment.

    Marks are aggregated map-side into wide rows with columns for each week, and only those rows are shuffled
    and joined. Even a hot enrollment produces few of them.
    """
    mark_counts = to_mark_counts(marks)
    count_columns = _get_count_columns(mark_counts, ())
    offsets = range(_WEEKS_PER_ROW)
    week = F.col("week_id")
    week_offset = week.bitwiseAND(_WEEKS_PER_ROW - 1)
    pivot_columns = (
        F.when(week_offset == offset, F.col(name)).alias(f"{name}_{offset}")
        for offset in offsets
        for name in count_columns
    )
    wide_df = mark_counts.select(
        "enrollment_id",
        "semester_id",
        (week - week_offset).alias("week_id"),
        *pivot_columns,
    )

    def build_week_struct(offset: int) -> Column:
        return F.struct(
            (week + offset).alias("week_id"),
            *(F.col(f"{name}_{offset}").alias(name) for name in count_columns),
        )

    return (
        aggregate_by_course(sum_tallies(wide_df), enrollments, courses)
        .select(
            "semester_id",
            "course_name",
            F.inline(F.array(*map(build_week_struct, offsets))),
        )
        .filter(F.col("marks").isNotNull())
        .select(*REPORT_KEYS, *count_columns)
    )


def format_report(weekly_counts: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Select the published report columns from the output of `compute_weekly_counts`."""
    return weekly_counts.select(*scope, *REPORT_KEYS, attendance_pct())


def _get_count_columns(tallies: DataFrame, scope: Sequence[str]) -> list[str]:
    return [
        name
        for name in tallies.columns
        if name not in (*scope, *_MARK_COUNT_KEYS, SALT_COLUMN)
    ]

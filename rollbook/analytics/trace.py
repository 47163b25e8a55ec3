"""The report's individual transformation steps, for tracing a published figure back to its source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.analytics.facts import join_marks_to_enrollments, build_roster
from rollbook.entities import (
    ATTENDANCE,
    ENROLLMENTS,
    ENTITIES,
    PERIOD_COLUMNS,
    REPORT_KEYS,
)
from rollbook.functions.marks import attendance_pct
from rollbook.operators.frames import union_with_label
from rollbook.operators.layers import to_ods
from rollbook.operators.report import (
    format_report,
    filter_named_courses,
    compute_weekly_counts,
    with_default_periods,
)
from rollbook.operators.sequences import add_row_positions
from rollbook.sources.tables import (
    read_batch,
    read_report_inputs,
    read_table,
    read_tables,
)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each entity's rows before and after removing exact duplicates."""
    batch = read_batch(spark, data_dir)
    raw_counts = union_with_label(
        {name: df.agg(F.count("*").alias("raw_rows")) for name, df in batch.items()},
        "entity",
    )
    ods_counts = {
        entity.name: to_ods(batch[entity.name], entity).agg(
            F.count("*").alias("ods_rows")
        )
        for entity in ENTITIES
    }
    return raw_counts.join(union_with_label(ods_counts, "entity"), "entity")


def default_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recorded semester and week with its reporting period and raw row count."""
    period_counts = (
        read_table(spark, data_dir, "attendance")
        .groupBy(*PERIOD_COLUMNS)
        .agg(F.count("*").alias("raw_rows"))
    )
    recorded_columns = [
        F.col(name).alias(f"recorded_{name}") for name in PERIOD_COLUMNS
    ]
    return with_default_periods(period_counts.select(*recorded_columns, "*"))


def join_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join marks to enrollments, producing one row per mark and matching enrollment version."""
    attendance, enrollments = read_tables(spark, data_dir, "attendance", "enrollments")
    joined = join_marks_to_enrollments(
        attendance, enrollments.distinct().select(*ENROLLMENTS.columns)
    )
    return joined.select(*ATTENDANCE.columns, "student_id", "course_id")


def join_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `join_enrollments` rows that match a course, once per course version."""
    attendance, enrollments, courses = read_report_inputs(spark, data_dir)
    joined = join_marks_to_enrollments(attendance, build_roster(enrollments, courses))
    return joined.select(*ATTENDANCE.columns, "student_id", "course_id", "course_name")


def drop_null_group_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `join_courses` rows with a non-null course name: exactly the rows the report counts."""
    return with_default_periods(filter_named_courses(join_courses(spark, data_dir)))


def grouped_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denominator and numerator of each published percentage."""
    return compute_weekly_counts(*read_report_inputs(spark, data_dir))


def rounded_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published percentage with its unrounded value."""
    exact_pct = (100.0 * F.col("present_marks") / F.col("marks")).alias("exact_pct")
    return grouped_presence(spark, data_dir).select(
        *REPORT_KEYS, exact_pct, attendance_pct()
    )


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted report with row numbers matching the export."""
    numbered = add_row_positions(
        format_report(grouped_presence(spark, data_dir)), [], REPORT_KEYS
    )
    return numbered.select(
        (F.col("position") + 1).alias("row_no"), *REPORT_KEYS, "attendance_pct"
    ).orderBy("row_no")

"""Checks for duplicate, missing and null attendance marks, and source-to-report row reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.entities import PERIOD_COLUMNS, REPORT_KEYS
from rollbook.functions.marks import present
from rollbook.operators.enrollments import with_enrollments
from rollbook.operators.frames import filled
from rollbook.operators.report import to_mark_counts, sum_tallies, compute_weekly_counts
from rollbook.operators.skew import HotKeys, transform_per_key, salted_join
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import read_report_inputs, read_table, read_tables

_ENROLLMENT_WEEK_KEYS = ["enrollment_id", *PERIOD_COLUMNS]
_CLASS_KEYS = ["course_id", "semester_id"]


def reconcile_marks(
    attendance_df: DataFrame, enrollments_df: DataFrame, courses_df: DataFrame
) -> DataFrame:
    """Count the raw rows that are deduplicated, dropped by each join or reported, per semester and week."""
    name_counts_df = (
        courses_df.distinct()
        .groupBy("course_id")
        .agg(F.count("course_name").alias("names"))
    )
    enrollment_courses_df = enrollments_df.distinct().select(
        "enrollment_id", "course_id"
    )
    # Join fan-out: output rows per mark for each enrollment, or null if none of its courses match.
    fan_out_df = (
        salted_join(
            enrollment_courses_df,
            name_counts_df,
            ["course_id"],
            HotKeys.find(enrollments_df, "course_id"),
            "left",
        )
        .groupBy("enrollment_id")
        .agg(F.sum("names").alias("fan_out"), F.lit(True).alias("is_enrolled"))
    )

    def count_marks(raw_df: DataFrame) -> DataFrame:
        return to_mark_counts(
            raw_df.groupBy(*raw_df.columns).count(), raw_rows=F.col("count")
        ).drop("present_marks")

    def sum_marks_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("marks")).otherwise(0))

    return (
        transform_per_key(attendance_df, "enrollment_id", count_marks, sum_tallies)
        .join(fan_out_df, "enrollment_id", "left")
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.sum(F.col("raw_rows") - F.col("marks")).alias("duplicate_rows"),
            sum_marks_where(F.col("is_enrolled").isNull()).alias("no_enrollment"),
            sum_marks_where(F.col("is_enrolled") & F.col("fan_out").isNull()).alias(
                "no_course"
            ),
            sum_marks_where(F.col("fan_out") == 0).alias("no_name"),
            sum_marks_where(F.col("fan_out") > 0).alias("counted_rows"),
            F.sum(F.col("marks") * F.zeroifnull("fan_out")).alias("report_rows"),
        )
    )


def report_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account for every attendance row as deduplicated, dropped by a join, counted or fanned out."""
    return reconcile_marks(*read_report_inputs(spark, data_dir))


def compute_null_flag_rates(
    attendance_df: DataFrame, enrollments_df: DataFrame, courses_df: DataFrame
) -> DataFrame:
    """Compute attendance rates for report groups with null flags, treating nulls as present, excluded or absent."""
    flagged_df = attendance_df.withColumn("flag_is_blank", F.col("is_present").isNull())
    counts_df = compute_weekly_counts(
        flagged_df, enrollments_df, courses_df, null_flags=F.col("flag_is_blank")
    )
    mark_count = F.col("marks")
    null_count = F.col("null_flags")
    present_count = F.col("present_marks")
    return counts_df.filter(null_count > 0).select(
        *REPORT_KEYS,
        mark_count,
        null_count,
        (present_count / mark_count).alias("reported_rate"),
        F.try_divide(present_count - null_count, mark_count - null_count).alias(
            "known_rate"
        ),
        ((present_count - null_count) / mark_count).alias("lowest_rate"),
    )


def null_flag_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how counting null ``is_present`` flags as present affects the reported rates."""
    return compute_null_flag_rates(*read_report_inputs(spark, data_dir))


def find_weeks_with_multiple_marks(attendance_df: DataFrame) -> DataFrame:
    """Return the weeks in which an enrollment has multiple distinct marks, flagging those that conflict."""

    def count_marks(raw_df: DataFrame) -> DataFrame:
        by_enrollment_week = raw_df.distinct().groupBy(*_ENROLLMENT_WEEK_KEYS)
        return by_enrollment_week.agg(
            F.count("*").alias("marks"),
            F.count_distinct("attendance_id").alias("attendance_ids"),
            F.count_if(~present()).alias("absent_marks"),
        )

    return (
        transform_per_key(
            filled(attendance_df, *_ENROLLMENT_WEEK_KEYS), "enrollment_id", count_marks
        )
        .filter(F.col("marks") > 1)
        .withColumn(
            "contradictory", F.col("absent_marks").between(1, F.col("marks") - 1)
        )
    )


def contradictory_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollments marked more than once in a week. The report counts all of these marks."""
    return find_weeks_with_multiple_marks(read_table(spark, data_dir, "attendance"))


def find_unmarked_enrollments(
    attendance_df: DataFrame, enrollments_df: DataFrame
) -> DataFrame:
    """Return class members with no mark in a week when at least half the class has one.

    A class is a course in a semester, and its members are the enrollments with any mark in it. Each member and
    each class is one row with a short array of weeks, so a large class is never collected into a single task.
    """
    by_enrollment_semester = filled(attendance_df, *_ENROLLMENT_WEEK_KEYS).groupBy(
        "enrollment_id", "semester_id"
    )
    enrollment_courses_df = filled(enrollments_df.select("enrollment_id", "course_id"))
    members_df = materialize(
        with_enrollments(
            by_enrollment_semester.agg(F.collect_set("week_id").alias("weeks")),
            enrollment_courses_df,
        )
    )
    classes_df = (
        members_df.select(*_CLASS_KEYS, F.posexplode("weeks").alias("index", "week_id"))
        .groupBy(*_CLASS_KEYS, "week_id")
        # Count each member only at the first week in its array to avoid double counting.
        .agg(
            F.count("*").alias("marked"),
            F.count_if(F.col("index") == 0).alias("members"),
        )
        .groupBy(*_CLASS_KEYS)
        .agg(
            F.sum("members").alias("class_size"),
            F.collect_list(F.struct("week_id", "marked")).alias("class_weeks"),
        )
    )

    def is_missing_mark(week: Column) -> Column:
        return (2 * week["marked"] >= F.col("class_size")) & ~F.array_contains(
            "weeks", week["week_id"]
        )

    return (
        salted_join(
            members_df, classes_df, _CLASS_KEYS, HotKeys.find(members_df, "course_id")
        )
        .select("*", F.inline(F.filter("class_weeks", is_missing_mark)))
        .select(*_CLASS_KEYS, "week_id", "enrollment_id", "class_size", "marked")
    )


def missing_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollments with no mark in a week their class met. The report's denominator excludes these."""
    return find_unmarked_enrollments(
        *read_tables(spark, data_dir, "attendance", "enrollments")
    )

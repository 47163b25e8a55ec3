"""Views of the weekly report: subtotals, trends and outliers.

Each builds on `compute_weekly_counts`, so windows run over a few weekly aggregates per course instead of raw marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from rollbook.entities import PERIOD_COLUMNS, REPORT_KEYS
from rollbook.functions.marks import attendance_pct, basis_points
from rollbook.operators.report import compute_weekly_counts
from rollbook.sources.tables import read_report_inputs

# Percentages based on fewer marks are too noisy to rank or flag.
MIN_MARKS = 10


def compute_subtotals(counts: DataFrame) -> DataFrame:
    """Compute counts and percentages over a cube of semester, week and course name. Null keys denote totals."""
    totals = counts.cube(*REPORT_KEYS).agg(
        F.sum("marks").alias("marks"), F.sum("present_marks").alias("present_marks")
    )
    return totals.select("*", attendance_pct())


def attendance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report with all subtotals and the grand total, aggregated from mark counts rather than percentages."""
    return compute_subtotals(
        compute_weekly_counts(*read_report_inputs(spark, data_dir))
    )


def compute_weekly_trends(counts: DataFrame, moving_weeks: int = 3) -> DataFrame:
    """Compute each week's attendance percentage, the previous percentage, and the moving and cumulative rates."""
    course_window = Window.partitionBy("semester_id", "course_name").orderBy("week_id")

    def compute_pooled_rate(window: WindowSpec) -> Column:
        return F.sum("present_marks").over(window) / F.sum("marks").over(window)

    return counts.select("*", attendance_pct()).select(
        *REPORT_KEYS,
        "attendance_pct",
        F.lag("attendance_pct").over(course_window).alias("previous_pct"),
        compute_pooled_rate(course_window.rangeBetween(1 - moving_weeks, 0)).alias(
            "moving_rate"
        ),
        compute_pooled_rate(course_window).alias("to_date_rate"),
    )


def course_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly attendance trend for each course and semester."""
    return compute_weekly_trends(
        compute_weekly_counts(*read_report_inputs(spark, data_dir))
    )


def find_lowest_attended_courses(
    counts: DataFrame, places: int = 10, min_marks: int = MIN_MARKS
) -> DataFrame:
    """Return the courses with the lowest attendance percentage each week, breaking ties by most marks, then name."""
    rank_window = Window.partitionBy(*PERIOD_COLUMNS).orderBy(
        "attendance_pct", F.desc("marks"), "course_name"
    )
    return (
        counts.filter(F.col("marks") >= min_marks)
        .select("*", attendance_pct())
        # Filter on the uncast row number so each task can keep only its local top N rows before the shuffle.
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select(
            *PERIOD_COLUMNS,
            F.col("place").cast("long"),
            "course_name",
            "marks",
            "attendance_pct",
        )
    )


def lowest_attended_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten courses with the lowest attendance in each week."""
    return find_lowest_attended_courses(
        compute_weekly_counts(*read_report_inputs(spark, data_dir))
    )


def detect_attendance_drops(
    counts: DataFrame, min_drop_points: int = 25, min_marks: int = MIN_MARKS
) -> DataFrame:
    """Find weeks with attendance at least ``min_drop_points`` percentage points below the course's semester median."""
    # Whole and half basis points are exactly representable as doubles, so the threshold comparison is exact.
    median_bps = F.percentile("hundredths", 0.5).over(
        Window.partitionBy("semester_id", "course_name")
    )
    return (
        counts.filter(F.col("marks") >= min_marks)
        .withColumn("hundredths", basis_points())
        .withColumn("median", median_bps)
        .filter(F.col("median") - F.col("hundredths") >= min_drop_points * 100)
        .select(
            *REPORT_KEYS,
            "marks",
            attendance_pct(),
            (F.col("median") / 100).alias("median_pct"),
        )
    )


def weekly_attendance_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks in which a course's attendance fell well below its semester median."""
    return detect_attendance_drops(
        compute_weekly_counts(*read_report_inputs(spark, data_dir))
    )

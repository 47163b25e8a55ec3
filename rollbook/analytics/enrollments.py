"""Attendance by enrollment and semester: registers, absence streaks and rate quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.marks import (
    TEACHING_WEEKS,
    has_week,
    in_teaching_weeks,
    period,
    present,
    week_bit,
)
from rollbook.operators.enrollments import count_distinct_marks
from rollbook.operators.frames import filled, union_all
from rollbook.sources.tables import read_table

PERCENTILES = (5, 10, 25, 50, 75, 90)
_ENROLLMENT_SEMESTER_KEYS = ["enrollment_id", "semester_id"]


def build_register(attendance: DataFrame) -> DataFrame:
    """Encode each teaching week as a symbol (P present, A absent, M mixed, - unmarked) and count all other marks.

    Duplicates cannot change a symbol, so only the few marks outside the teaching weeks are deduplicated.
    """
    marks = filled(attendance, "enrollment_id")
    is_teaching_week = in_teaching_weeks().eqNullSafe(True)
    teaching_marks = marks.filter(is_teaching_week).select(
        *_ENROLLMENT_SEMESTER_KEYS,
        F.when(present(), week_bit()).alias("present"),
        F.when(~present(), week_bit()).alias("absent"),
    )
    other_marks = (
        marks.filter(~is_teaching_week)
        .distinct()
        .select(*_ENROLLMENT_SEMESTER_KEYS, F.lit(True).alias("is_other"))
    )

    def encode_week(week: int) -> Column:
        is_present = has_week("present", week)
        is_absent = has_week("absent", week)
        return (
            F.when(is_present & is_absent, "M")
            .when(is_present, "P")
            .when(is_absent, "A")
            .otherwise("-")
        )

    return (
        union_all([teaching_marks, other_marks])
        .groupBy("enrollment_id", period("semester_id"))
        .agg(
            F.bit_or("present").alias("present"),
            F.bit_or("absent").alias("absent"),
            F.count("is_other").alias("other_marks"),
        )
        .select(
            *_ENROLLMENT_SEMESTER_KEYS,
            F.concat(*map(encode_week, TEACHING_WEEKS)).alias("week_symbols"),
            "other_marks",
        )
    )


def attendance_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attendance register, with one row per enrollment and semester."""
    return build_register(read_table(spark, data_dir, "attendance"))


def find_absence_streaks(attendance: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Find streaks of at least ``min_weeks`` consecutive weeks in which an enrollment has marks, all of them absent."""
    # Gaps and islands: week number minus row number is constant within a streak, so it identifies the streak.
    streak_id = F.col("week_id") - F.row_number().over(
        Window.partitionBy(*_ENROLLMENT_SEMESTER_KEYS).orderBy("week_id")
    )
    return (
        filled(attendance, *_ENROLLMENT_SEMESTER_KEYS, "week_id")
        .groupBy(*_ENROLLMENT_SEMESTER_KEYS, "week_id")
        .agg(F.bool_or(present()).alias("attended"))
        .filter(~F.col("attended"))
        .withColumn("run", streak_id)
        .groupBy(*_ENROLLMENT_SEMESTER_KEYS, "run")
        .agg(
            F.min("week_id").alias("first_week"),
            F.max("week_id").alias("last_week"),
            F.count("*").alias("weeks_absent"),
        )
        .filter(F.col("weeks_absent") >= min_weeks)
        .drop("run")
    )


def absence_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enrollment's absence streaks of three or more consecutive weeks."""
    return find_absence_streaks(read_table(spark, data_dir, "attendance"))


def estimate_rate_quantiles(
    attendance: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of enrollment attendance rates per semester, within a rank error of 0.01%.

    Mergeable quantile sketches avoid sorting a semester's rates or shuffling them to a single partition.
    """
    counts = count_distinct_marks(attendance, period("semester_id"))
    rates = counts.withColumn("rate", F.col("present_marks") / F.col("marks"))
    quantiles = F.percentile_approx(
        "rate", [p / 100 for p in percentiles], accuracy=10_000
    )
    percentile_labels = (
        F.lit(list(percentiles)).cast("array<bigint>").alias("percentile_no")
    )
    return (
        rates.groupBy("semester_id")
        .agg(F.count("*").alias("enrollment_count"), quantiles.alias("rates"))
        .select(
            "*", F.inline(F.arrays_zip(percentile_labels, F.col("rates").alias("rate")))
        )
        .select("semester_id", "percentile_no", "enrollment_count", "rate")
    )


def approx_attendance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of enrollment attendance rates for each semester."""
    return estimate_rate_quantiles(read_table(spark, data_dir, "attendance"))

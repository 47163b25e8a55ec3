"""Attendance by student. Marks are aggregated per enrollment before any join, which also mitigates key skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.marks import attendance_pct, period, present
from rollbook.operators.enrollments import count_distinct_marks, with_enrollments
from rollbook.operators.frames import filled
from rollbook.operators.skew import HotKeys, salted_join
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import read_tables

# 2^14 registers give a standard error of 0.8%. Low-cardinality sketches stay small and nearly exact.
_HLL_LG_CONFIG_K = 14


def rank_students_by_attendance(
    attendance: DataFrame, enrollments: DataFrame, students: DataFrame
) -> DataFrame:
    """Compute each student's attendance percentage and rank per semester. Ties share a rank.

    Ranking a semester directly would sort all its students in one task. There are at most 10,001
    distinct percentages, so ranks are computed from their cumulative counts and joined back.
    """
    student_totals = materialize(
        with_enrollments(
            count_distinct_marks(attendance, period("semester_id")),
            filled(enrollments, "student_id"),
        )
        .groupBy("student_id", "semester_id")
        .agg(
            F.count_distinct("course_id").alias("courses_taken"),
            F.sum("marks").alias("marks"),
            F.sum("present_marks").alias("present_marks"),
        )
        .select("student_id", "semester_id", "courses_taken", "marks", attendance_pct())
    )
    rank_keys = ["semester_id", "attendance_pct"]
    cumulative_count = F.sum("count").over(
        Window.partitionBy("semester_id").orderBy(F.desc("attendance_pct"))
    )
    ranks = (
        student_totals.groupBy(*rank_keys)
        .count()
        .withColumn("semester_rank", cumulative_count - F.col("count") + 1)
    )
    student_names = students.groupBy("student_id").agg(
        F.min("student_name").alias("student_name")
    )
    return (
        salted_join(
            student_totals,
            ranks,
            rank_keys,
            HotKeys.find(student_totals, "attendance_pct"),
        )
        .join(student_names, "student_id", "left")
        .select(
            "student_id",
            "semester_id",
            "student_name",
            "courses_taken",
            "marks",
            "attendance_pct",
            "semester_rank",
        )
    )


def student_semester_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's name, attendance percentage and rank per semester."""
    return rank_students_by_attendance(
        *read_tables(spark, data_dir, "attendance", "enrollments", "students")
    )


def retention(attendance: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Compute active students and retention per cohort and semester, with cohorts defined by first semester attended."""
    active_enrollments = filled(
        attendance.filter(present()).select("enrollment_id", "semester_id")
    ).distinct()
    return (
        with_enrollments(
            active_enrollments,
            filled(enrollments.select("enrollment_id", "student_id")),
        )
        .groupBy("student_id")
        .agg(F.collect_set("semester_id").alias("semesters"))
        .select(
            F.array_min("semesters").alias("cohort_semester"),
            F.explode("semesters").alias("semester_id"),
        )
        .groupBy("cohort_semester", "semester_id")
        .agg(F.count("*").alias("active_students"))
        # Every student in a cohort is active in its first semester, so the maximum count is the cohort size.
        .withColumn(
            "cohort_size",
            F.max("active_students").over(Window.partitionBy("cohort_semester")),
        )
        .withColumn("retention", F.col("active_students") / F.col("cohort_size"))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each student cohort still attending in each semester."""
    return retention(*read_tables(spark, data_dir, "attendance", "enrollments"))


def estimate_distinct_attendees(
    attendance: DataFrame, enrollments: DataFrame
) -> DataFrame:
    """Estimate distinct attendees by course and semester. A null key denotes a total over that dimension.

    One HyperLogLog sketch is built per course and semester, and the sketches are merged to get the totals.
    """
    active_enrollments = (
        attendance.filter(present())
        .select("enrollment_id", period("semester_id"))
        .distinct()
    )
    return (
        with_enrollments(
            active_enrollments, filled(enrollments, "student_id", "course_id")
        )
        .groupBy("course_id", "semester_id")
        # Hash the id first because the sketch ignores empty strings.
        .agg(
            F.hll_sketch_agg(F.xxhash64("student_id"), _HLL_LG_CONFIG_K).alias(
                "students"
            )
        )
        .cube("course_id", "semester_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("students")).alias("attendees"))
    )


def approx_distinct_attendees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct attendee count per course and semester, with totals."""
    return estimate_distinct_attendees(
        *read_tables(spark, data_dir, "attendance", "enrollments")
    )

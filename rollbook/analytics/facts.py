"""The attendance fact table: individual marks joined to their enrollment, course and student."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.entities import ATTENDANCE, COURSES, ENROLLMENTS, Batch
from rollbook.operators.layers import ods_attendance
from rollbook.operators.report import with_default_periods
from rollbook.operators.skew import SALT_COLUMN, HotKeys, salted_join
from rollbook.sinks.warehouse import Warehouse
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import read_batch

FACT_COLUMNS = (
    "attendance_id",
    "enrollment_id",
    "student_id",
    "student_name",
    "course_id",
    "course_name",
    "semester_id",
    "week_id",
    "is_present",
)


def build_roster(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Deduplicate and join enrollments and courses, dropping enrollments with no matching course."""
    return salted_join(
        enrollments.distinct().select(*ENROLLMENTS.columns),
        courses.distinct().select(*COURSES.columns),
        ["course_id"],
        HotKeys.find(enrollments, "course_id"),
    )


def join_marks_to_enrollments(
    attendance: DataFrame, enrollments: DataFrame
) -> DataFrame:
    """Deduplicate marks and inner join them to ``enrollments`` on ``enrollment_id``."""
    # Materialize first, or Spark greatly overestimates an upstream join's size and treats the marks as the smaller side.
    enrollments = materialize(enrollments)
    hot_keys = HotKeys.find(attendance, "enrollment_id")
    marks = ods_attendance(hot_keys.spread(attendance)).select(
        *ATTENDANCE.columns, SALT_COLUMN
    )
    return salted_join(marks, enrollments, ["enrollment_id"], hot_keys)


def build_fact_table(batch: Batch) -> DataFrame:
    """Build the fact table from a raw batch. The small tables are joined first, so marks are joined only once."""
    student_names = (
        batch["students"]
        .groupBy("student_id")
        .agg(F.min("student_name").alias("student_name"))
    )
    hot_keys = HotKeys.find(batch["enrollments"], "student_id")
    roster = salted_join(
        build_roster(batch["enrollments"], batch["courses"]),
        student_names,
        ["student_id"],
        hot_keys,
        "left",
    )
    return with_default_periods(
        join_marks_to_enrollments(batch["attendance"], roster)
    ).select(*FACT_COLUMNS)


def attendance_facts(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite and return the reporting fact table: every mark with its enrollment, course and student."""
    return Warehouse(spark, warehouse).replace(
        "attendance_facts", build_fact_table(read_batch(spark, data_dir))
    )

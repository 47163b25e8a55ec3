"""Aggregate attendance marks per enrollment and join them to students and courses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.entities import ENROLLMENTS
from rollbook.operators.frames import filled
from rollbook.operators.layers import ods_attendance
from rollbook.operators.skew import HotKeys, transform_per_key, salted_join


def count_distinct_marks(attendance: DataFrame, *group_columns: Column) -> DataFrame:
    """Count deduplicated ``marks`` and ``present_marks`` per enrollment and any additional ``group_columns``."""

    def count_marks(raw_df: DataFrame) -> DataFrame:
        grouped = ods_attendance(raw_df).groupBy("enrollment_id", *group_columns)
        return grouped.agg(
            F.count("*").alias("marks"), F.count_if("is_present").alias("present_marks")
        )

    return transform_per_key(
        filled(attendance, "enrollment_id"), "enrollment_id", count_marks
    )


def with_enrollments(summaries: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Join ``summaries``, which has a few rows per enrollment id, to the distinct rows of ``enrollments``.

    The summaries cannot be skewed, but one id, such as a guest card's, may be shared by very many students.
    Extra enrollment columns are used for deduplication, then dropped to avoid name collisions.
    """
    deduplicated = enrollments.distinct().select(
        *(name for name in ENROLLMENTS.columns if name in enrollments.columns)
    )
    return salted_join(
        deduplicated,
        summaries,
        ["enrollment_id"],
        HotKeys.find(enrollments, "enrollment_id"),
    )

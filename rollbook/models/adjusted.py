"""Course attendance rates adjusted for student effects.

The model is ``rate = mean + student effect + course effect``, with a ridge penalty on all effects.
Given the course effects, each student effect is a regularized mean. Substituting it leaves one linear
system in the course effects, which is solved by matrix-free conjugate gradient: each matrix-vector
product aggregates by student and then by course. Both sets of effects stay distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.enrollments import count_distinct_marks, with_enrollments
from rollbook.operators.frames import filled
from rollbook.operators.linear import solve_conjugate_gradient
from rollbook.operators.skew import HotKeys, repeated_join, salted_join
from rollbook.sources.scratch import materialize_with_metrics
from rollbook.sources.tables import read_tables


def compute_student_course_rates(
    attendance: DataFrame, enrollments: DataFrame
) -> DataFrame:
    """Compute the attendance rate per student and course across all periods."""
    return (
        with_enrollments(
            count_distinct_marks(attendance),
            filled(enrollments, "student_id", "course_id"),
        )
        .groupBy("student_id", "course_id")
        .agg((F.sum("present_marks") / F.sum("marks")).alias("rate"))
    )


def compute_adjusted_rates(
    rates: DataFrame, penalty: float = 2.0, tolerance: float = 1e-9
) -> DataFrame:
    """Return each course's student count, mean ``rate`` and adjusted rate (overall mean plus course effect)."""
    rates, metrics = materialize_with_metrics(rates, mean=F.zeroifnull(F.avg("rate")))
    hot_students = HotKeys.find(rates, "student_id")
    hot_courses = HotKeys.find(rates, "course_id")

    def regularized_mean(total: Column) -> Column:
        return total / (F.count("*") + penalty)

    deviation = F.col("rate") - metrics["mean"]
    student_effects = rates.groupBy("student_id").agg(
        regularized_mean(F.sum(deviation)).alias("habit"),
        regularized_mean(F.lit(1)).alias("pull"),
    )
    linear_system = (
        salted_join(rates, student_effects, ["student_id"], hot_students)
        .groupBy("course_id")
        .agg(
            F.count("*").alias("student_count"),
            F.avg("rate").alias("mean_rate"),
            F.sum(deviation - F.col("habit")).alias("target"),
            (F.sum(1 - F.col("pull")) + penalty).alias("diagonal"),
        )
    )
    student_courses = rates.select("student_id", "course_id")
    with (
        repeated_join(student_courses, ["course_id"], hot_courses) as join_on_course,
        repeated_join(student_courses, ["student_id"], hot_students) as join_on_student,
    ):

        def matvec(courses: DataFrame) -> DataFrame:
            joined = join_on_course(courses.select("course_id", "vector"))
            student_means = joined.groupBy("student_id").agg(
                regularized_mean(F.sum("vector")).alias("absorbed")
            )
            corrections = (
                join_on_student(student_means)
                .groupBy("course_id")
                .agg(F.sum("absorbed").alias("lost"))
            )
            product = (F.col("student_count") + penalty) * F.col("vector") - F.col(
                "lost"
            )
            return (
                courses.join(corrections, "course_id")
                .withColumn("product", product)
                .drop("lost")
            )

        solution = solve_conjugate_gradient(linear_system, matvec, tolerance)
    return solution.select(
        "course_id",
        "student_count",
        "mean_rate",
        (F.col("solution") + metrics["mean"]).alias("adjusted_rate"),
    )


def adjusted_course_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each course's attendance rate for an average student, so courses can be compared fairly."""
    return compute_adjusted_rates(
        compute_student_course_rates(
            *read_tables(spark, data_dir, "attendance", "enrollments")
        )
    )

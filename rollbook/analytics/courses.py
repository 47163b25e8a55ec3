"""Course roster summaries, student overlap between courses, and connected components of courses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.marks import present
from rollbook.operators import pairs
from rollbook.operators.components import connected_components
from rollbook.operators.frames import filled, union_all
from rollbook.operators.skew import HotKeys, salted_join, with_group_aggregates
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import read_table, read_tables


def summarize_rosters(
    courses: DataFrame, enrollments: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Count each course's enrollments, distinct and repeat students, and enrollments never marked or never present."""
    attendance_flags = attendance.groupBy("enrollment_id").agg(
        F.bool_or(present()).alias("attended")
    )
    enrollment_counts = (
        enrollments.select("course_id", "enrollment_id")
        .distinct()
        .join(attendance_flags, "enrollment_id", "left")
        .groupBy("course_id")
        .agg(
            F.count("*").alias("enrolled"),
            F.count_if(F.col("attended").isNull()).alias("never_marked"),
            F.count_if(~F.col("attended")).alias("never_present"),
        )
    )
    student_counts = (
        filled(enrollments, "student_id")
        .groupBy("course_id", "student_id")
        .agg((F.min("enrollment_id") != F.max("enrollment_id")).alias("repeats"))
        .groupBy("course_id")
        .agg(
            F.count("*").alias("distinct_students"),
            F.count_if("repeats").alias("repeat_students"),
        )
    )
    return (
        courses.select("course_id")
        .distinct()
        .join(enrollment_counts, "course_id", "left")
        .join(student_counts, "course_id", "left")
        .select(
            "course_id",
            "enrolled",
            "distinct_students",
            "repeat_students",
            "never_marked",
            "never_present",
        )
        .fillna(0)
    )


def course_enrollment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollment and participation counts for each course."""
    return summarize_rosters(
        *read_tables(spark, data_dir, "courses", "enrollments", "attendance")
    )


def compute_course_overlaps(
    enrollments: DataFrame, tile_size: int = pairs.TILE_SIZE
) -> DataFrame:
    """Compute the shared student count and Jaccard similarity for each pair of courses with a student in common.

    Pairs are generated from each student's course list, so large courses add no overhead and disjoint
    courses are never compared. Identical course lists are expanded once, weighted by student count.
    """
    student_courses = materialize(
        filled(enrollments.select("student_id", "course_id")).distinct()
    )
    course_tiles = pairs.tiles(student_courses, "student_id", "course_id", tile_size)
    tile_pairs = pairs.pair_tiles_within_groups(course_tiles, "student_id")
    weighted_pairs = tile_pairs.groupBy(*tile_pairs.columns).agg(
        F.count("*").alias("students")
    )
    course_sizes = student_courses.groupBy("course_id").count()
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared_students")
    return (
        pairs.explode_tile_pairs(weighted_pairs)
        .groupBy(F.col("a").alias("course_id_a"), F.col("b").alias("course_id_b"))
        .agg(F.sum("students").alias("shared_students"))
        .join(course_sizes.toDF("course_id_a", "size_a"), "course_id_a")
        .join(course_sizes.toDF("course_id_b", "size_b"), "course_id_b")
        .withColumn("overlap_share", F.col("shared_students") / union_size)
        .select("course_id_a", "course_id_b", "shared_students", "overlap_share")
    )


def course_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student overlap between courses, to identify those that should not be scheduled together."""
    return compute_course_overlaps(read_table(spark, data_dir, "enrollments"))


def find_course_components(enrollments: DataFrame) -> DataFrame:
    """Assign each course to its connected component in the graph of courses linked by shared students.

    A student's courses are linked to their smallest course id rather than pairwise, which yields
    the same components with one edge per enrollment.
    """
    student_courses = materialize(
        filled(enrollments, "course_id").select("student_id", "course_id").distinct()
    )
    first_courses = (
        filled(student_courses)
        .groupBy("student_id")
        .agg(F.min("course_id").alias("first_course"))
    )
    edges = salted_join(
        student_courses,
        first_courses,
        ["student_id"],
        HotKeys.find(student_courses, "student_id"),
    )
    components = connected_components(
        edges.select(F.col("course_id").alias("a"), F.col("first_course").alias("b"))
    )
    courses = materialize(
        # Count each student under their first course only, so they are counted once per component.
        union_all(
            [
                student_courses.select("course_id"),
                first_courses.withColumnRenamed("first_course", "course_id"),
            ]
        )
        .groupBy("course_id")
        .agg(F.count("student_id").alias("students"))
        .join(components.withColumnRenamed("node", "course_id"), "course_id", "left")
        .withColumn("component", F.coalesce("component", "course_id"))
    )
    aggregations = {
        "group_id": (F.min, "course_id"),
        "group_courses": (F.sum, F.lit(1)),
        "group_students": (F.sum, "students"),
    }
    return with_group_aggregates(courses, ["component"], **aggregations).select(
        "course_id", *aggregations
    )


def course_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of courses that share no students with other groups and can be scheduled independently."""
    return find_course_components(read_table(spark, data_dir, "enrollments"))

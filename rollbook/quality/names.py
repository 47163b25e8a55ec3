"""Near-duplicate detection for course and student names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import normalized_name
from rollbook.operators import pairs
from rollbook.operators.components import connected_components
from rollbook.operators.frames import filled
from rollbook.operators.similarity import find_one_edit_pairs
from rollbook.operators.skew import HotKeys, salted_join, with_group_aggregates
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import read_table


def find_name_variants(courses_df: DataFrame) -> DataFrame:
    """Return normalized course names that have multiple course IDs or multiple spellings."""
    names_df = filled(courses_df.select("course_id", "course_name")).distinct()
    names_df = names_df.withColumn(
        "normalized_name", normalized_name(F.col("course_name"))
    )
    id_counts_df = names_df.groupBy("normalized_name").agg(
        F.count_distinct("course_id").alias("course_ids")
    )
    most_common_spelling = F.min(F.struct(-F.col("count"), "course_name"))[
        "course_name"
    ]
    spellings_df = (
        names_df.groupBy("normalized_name", "course_name")
        .count()
        .groupBy("normalized_name")
        .agg(
            F.count("*").alias("spellings"),
            most_common_spelling.alias("usual_spelling"),
        )
    )
    return id_counts_df.join(spellings_df, "normalized_name").filter(
        (F.col("course_ids") > 1) | (F.col("spellings") > 1)
    )


def course_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find courses that the report merges because they share a name, or splits because spellings differ."""
    return find_name_variants(read_table(spark, data_dir, "courses"))


def find_matching_students(
    students_df: DataFrame, tile_size: int = pairs.TILE_SIZE
) -> DataFrame:
    """Return all student ID pairs whose normalized names have an edit ``distance`` of 0 or 1.

    Matching runs on distinct names, which are expanded to ID pairs only for the output. Pair counts grow
    quadratically for common names, so prefer `cluster_students` unless the pairs are needed.
    """
    names_df = _normalize_student_names(students_df)
    tiles_df = materialize(pairs.tiles(names_df, "name", "student_id", tile_size))
    exact_df = pairs.pair_tiles_within_groups(tiles_df, "name")
    fuzzy_df = pairs.pair_tiles_across_groups(
        tiles_df, "name", find_one_edit_pairs(tiles_df.select("name"))
    )
    matches_df = exact_df.withColumn("distance", F.lit(0)).union(
        fuzzy_df.withColumn("distance", F.lit(1))
    )
    return (
        pairs.explode_tile_pairs(matches_df)
        .groupBy(F.col("a").alias("student_id_a"), F.col("b").alias("student_id_b"))
        .agg(F.min("distance").cast("long").alias("distance"))
    )


def student_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate registrations: different student IDs with identical or near-identical names."""
    return find_matching_students(read_table(spark, data_dir, "students"))


def cluster_students(students_df: DataFrame) -> DataFrame:
    """Cluster students into connected components of name matches, returning one row per matched student.

    Each student is linked only to the smallest ID with the same name, so cost and output size stay
    linear however many students share a name.
    """
    names_df = _normalize_student_names(students_df)
    min_ids_df = materialize(
        names_df.groupBy("name").agg(F.min("student_id").alias("first_id"))
    )
    exact_edges_df = salted_join(
        names_df, min_ids_df, ["name"], HotKeys.find(names_df, "name")
    ).select("student_id", "first_id")
    fuzzy_edges_df = (
        find_one_edit_pairs(min_ids_df.select("name"))
        .toDF("name_a", "name_b")
        .join(min_ids_df.toDF("name_a", "a"), "name_a")
        .join(min_ids_df.toDF("name_b", "b"), "name_b")
    )
    components_df = connected_components(
        fuzzy_edges_df.select("a", "b").union(exact_edges_df)
    )
    aggregates = {"cluster_id": (F.min, "node"), "cluster_size": (F.sum, F.lit(1))}
    return with_group_aggregates(components_df, ["component"], **aggregates).select(
        F.col("node").alias("student_id"), *aggregates
    )


def student_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of possible duplicate registrations for review, each identified by its smallest student ID."""
    return cluster_students(read_table(spark, data_dir, "students"))


def _normalize_student_names(students_df: DataFrame) -> DataFrame:
    names_df = students_df.select(
        "student_id", normalized_name(F.col("student_name")).alias("name")
    )
    return materialize(names_df.distinct()).filter(F.col("name") != "")

"""K-means clustering of weekly attendance patterns over a semester."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.marks import (
    TEACHING_WEEKS,
    has_week,
    in_teaching_weeks,
    present,
    week_bit,
)
from rollbook.operators.frames import filled
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import read_table

_ENROLLMENT_SEMESTER_KEYS = ["enrollment_id", "semester_id"]
_WEEK_BITMASK_COLUMNS = ["marked_weeks", "present_weeks"]
# Fixed partitioning keeps the k-means result independent of input order and Spark cluster size.
_PATTERN_PARTITIONS = 4


def cluster_attendance_patterns(
    attendance: DataFrame, num_clusters: int = 4
) -> DataFrame:
    """Return ``mean_presence`` and ``cluster_no`` per enrollment and semester; cluster 1 has the highest attendance.

    A week is present, absent or unmarked, so there are at most 3^13 patterns regardless of the number of
    enrollments. K-means runs on those patterns, weighted by frequency, and their labels are safe to broadcast.
    """
    enrollment_semesters = materialize(
        filled(attendance, *_ENROLLMENT_SEMESTER_KEYS)
        .filter(in_teaching_weeks())
        .groupBy(*_ENROLLMENT_SEMESTER_KEYS)
        .agg(
            F.bit_or(week_bit()).alias("marked_weeks"),
            F.bit_or(F.when(present(), week_bit()).otherwise(0)).alias("present_weeks"),
        )
    )
    patterns = materialize(
        enrollment_semesters.groupBy(*_WEEK_BITMASK_COLUMNS)
        .count()
        .withColumn(
            "mean_presence", F.bit_count("present_weeks") / F.bit_count("marked_weeks")
        )
        .withColumn(
            "pattern", F.transform(F.lit(list(TEACHING_WEEKS)), _presence_in_week)
        )
    )
    centroids = F.lit(
        sorted(_fit_centroids(patterns, num_clusters), key=sum, reverse=True)
    ).cast("array<array<double>>")
    labels = patterns.withColumn(
        "distances", F.transform(centroids, _squared_distance)
    ).select(
        *_WEEK_BITMASK_COLUMNS,
        "mean_presence",
        F.array_position("distances", F.array_min("distances")).alias("cluster_no"),
    )
    return enrollment_semesters.join(F.broadcast(labels), _WEEK_BITMASK_COLUMNS).drop(
        *_WEEK_BITMASK_COLUMNS
    )


def attendance_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster enrollments into four typical attendance patterns, such as steady or declining."""
    return cluster_attendance_patterns(read_table(spark, data_dir, "attendance"))


def _presence_in_week(week: Column) -> Column:
    """Return 1 if present and 0 if absent; impute an unmarked week with the mean of the marked weeks."""
    observed_presence = F.when(
        has_week("marked_weeks", week), has_week("present_weeks", week).cast("double")
    )
    return observed_presence.otherwise(F.col("mean_presence"))


def _squared_distance(centre: Column) -> Column:
    diffs = F.zip_with("pattern", centre, lambda value, mean: value - mean)
    return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)


def _fit_centroids(patterns: DataFrame, num_clusters: int) -> list[list[float]]:
    points = patterns.groupBy("pattern").agg(F.sum("count").alias("weight"))
    first_points = points.take(num_clusters + 1)
    if len(first_points) <= num_clusters:
        return sorted(point.pattern for point in first_points)
    partitioned = points.repartition(
        _PATTERN_PARTITIONS, "pattern"
    ).sortWithinPartitions("pattern")
    features = partitioned.select(
        array_to_vector("pattern").alias("features"), "weight"
    )
    model = KMeans(k=num_clusters, weightCol="weight", seed=0, tol=0.02).fit(features)
    return [centroid.tolist() for centroid in model.clusterCenters()]

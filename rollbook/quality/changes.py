"""Change detection between two full snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.entities import PERIOD_COLUMNS
from rollbook.functions.marks import period, present
from rollbook.functions.text import quoted
from rollbook.operators.frames import union_with_label, union_all
from rollbook.operators.layers import for_each_entity
from rollbook.operators.skew import transform_per_key
from rollbook.sources.tables import read_batch, read_tables


def find_changed_keys(prior: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Return the keys whose sets of distinct rows differ between two snapshots.

    The snapshots are unioned and grouped rather than joined, so duplicate keys cause no fan-out.
    """
    in_prior = F.col("in_prior")
    in_current = F.col("in_current")
    change_type = (
        F.when(~F.bool_or(in_prior), "inserted")
        .when(~F.bool_or(in_current), "deleted")
        .otherwise("changed")
    )

    def compare_versions(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*(quoted(name) for name in df.columns if name != "in_current"))
            .agg(
                F.bool_or(~in_current).alias("in_prior"),
                F.bool_or(in_current).alias("in_current"),
            )
            .groupBy(key)
            .agg(
                change_type.alias("change_type"),
                F.count_if(~in_prior).alias("versions_added"),
                F.count_if(~in_current).alias("versions_removed"),
            )
        )

    return (
        transform_per_key(_union_snapshots(prior, current), key, compare_versions)
        .filter(F.col("versions_added") + F.col("versions_removed") > 0)
        .withColumnRenamed(key, "key_value")
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of each entity that were inserted, deleted or changed since the prior batch."""
    prior = read_batch(spark, data_dir, "prior_")
    current = read_batch(spark, data_dir)
    changes = for_each_entity(
        spark,
        lambda entity: find_changed_keys(
            prior[entity.name], current[entity.name], entity.key
        ),
    )
    return union_with_label(changes, "entity")


def count_weekly_changes(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Count retained, late-arriving, removed and corrected (presence changed) attendance ids per semester and week."""
    was_present = F.col("was_present")
    now_present = F.col("now_present")
    retained_count = F.count_if(was_present.isNotNull() & now_present.isNotNull())
    return (
        _union_snapshots(prior, current)
        .groupBy(*map(period, PERIOD_COLUMNS), "attendance_id")
        .agg(
            F.bool_or(F.when(~F.col("in_current"), present())).alias("was_present"),
            F.bool_or(F.when(F.col("in_current"), present())).alias("now_present"),
        )
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            retained_count.alias("kept_ids"),
            F.count_if(was_present.isNull()).alias("late_ids"),
            F.count_if(now_present.isNull()).alias("removed_ids"),
            F.count_if(was_present != now_present).alias("corrected_ids"),
            F.try_divide(retained_count, F.count(now_present)).alias("settled_share"),
        )
    )


def late_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how complete each week was at the previous load, to show when its figures become reliable."""
    return count_weekly_changes(
        *read_tables(spark, data_dir, "prior_attendance", "attendance")
    )


def _union_snapshots(prior: DataFrame, current: DataFrame) -> DataFrame:
    return union_all(
        [
            prior.withColumn("in_current", F.lit(False)),
            current.withColumn("in_current", F.lit(True)),
        ]
    )

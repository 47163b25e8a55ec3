"""Checks for duplicate keys and orphaned foreign keys. Neither is validated during the load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.entities import ATTENDANCE, COURSES, ENROLLMENTS, STUDENTS
from rollbook.functions.text import normalize_id, quoted
from rollbook.operators.frames import union_with_label
from rollbook.operators.layers import for_each_entity
from rollbook.operators.skew import HotKeys, transform_per_key
from rollbook.sources.tables import read_batch

# (child, parent) entity pairs. The foreign key column has the same name as the parent's key.
FOREIGN_KEYS = (
    (ATTENDANCE, ENROLLMENTS),
    (ENROLLMENTS, STUDENTS),
    (ENROLLMENTS, COURSES),
)


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key with its number of distinct row versions and the columns that differ.

    Most keys are unique. They are filtered out first, so tasks only hash and compare rows with duplicate keys.
    """
    non_key_columns = sorted(name for name in df.columns if name != key)

    def name_if_differs(name: str) -> Column:
        # Wrap in a struct so that nulls compare like any other value.
        value = F.struct(quoted(name))
        return F.when(F.min(value) != F.max(value), name)

    def summarize_versions(rows_df: DataFrame) -> DataFrame:
        versions_df = rows_df.groupBy(*map(quoted, rows_df.columns)).agg(
            F.count("*").alias("row_copies")
        )
        return versions_df.groupBy(key).agg(
            F.sum("row_copies").alias("raw_rows"),
            F.count("*").alias("versions"),
            F.concat_ws(",", *map(name_if_differs, non_key_columns)).alias(
                "differing_columns"
            ),
        )

    non_hot_df, hot_df = HotKeys.find(df, key).split(df)
    # IDs often share a prefix, so sorting by their hash first is faster.
    rows_per_key = F.count("*").over(Window.partitionBy(F.xxhash64(key), key))
    duplicates_df = (
        non_hot_df.withColumn("rows_of_key", rows_per_key)
        .filter(F.col("rows_of_key") > 1)
        .drop("rows_of_key")
    )
    summary_df = summarize_versions(duplicates_df).unionByName(
        summarize_versions(hot_df)
    )
    return summary_df.filter(F.col("raw_rows") > 1).withColumnRenamed(key, "key_value")


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a batch's duplicate keys: harmless exact duplicates and conflicting versions that fan out report rows."""
    batch = read_batch(spark, data_dir)
    return union_with_label(
        for_each_entity(
            spark, lambda entity: find_duplicate_keys(batch[entity.name], entity.key)
        ),
        "entity",
    )


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return ``key`` values missing from ``parent_df``, suggesting a key that differs only in case or surrounding spaces."""
    parent_keys_df = parent_df.select(key).distinct()
    suggestions_df = parent_keys_df.groupBy(
        normalize_id(F.col(key)).alias("folded")
    ).agg(F.min(key).alias("suggested_key"))
    return (
        transform_per_key(
            child_df,
            key,
            lambda df: df.distinct()
            .groupBy(key)
            .agg(F.count("*").alias("orphan_rows")),
        )
        .join(parent_keys_df, key, "left_anti")
        .join(suggestions_df, normalize_id(F.col(key)) == F.col("folded"), "left")
        .select(F.col(key).alias("missing_value"), "orphan_rows", "suggested_key")
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned foreign keys that the report's joins silently drop, with the likely intended key."""
    batch = read_batch(spark, data_dir)
    orphans_by_column = {
        f"{child.name}.{parent.key}": find_orphan_keys(
            batch[child.name], batch[parent.name], parent.key
        )
        for child, parent in FOREIGN_KEYS
    }
    return union_with_label(orphans_by_column, "source_column")


def find_frequent_values(
    df: DataFrame, column: str, min_support: float = 0.01
) -> DataFrame:
    """Return all values found in at least a ``min_support`` fraction of rows, and none below half that threshold.

    A single scan builds one frequent-items sketch per task, and only the sketches are shuffled. They are
    sized so that the count error never exceeds ``min_support / 5`` of the total row count.
    """
    sketch = F.call_function(
        "approx_top_k",
        F.col(column),
        F.lit(int(2 / min_support)),
        F.lit(int(20 / min_support)),
    )
    return (
        df.agg(sketch.alias("top"), F.count("*").alias("table_rows"))
        .select(F.inline("top").alias("key_value", "estimated_rows"), "table_rows")
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("estimated_rows") >= 0.75 * min_support * F.col("table_rows"))
        )
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which foreign key values account for at least 1% of their table, such as a shared guest card."""
    batch = read_batch(spark, data_dir)
    hot_keys_by_column = {
        f"{child.name}.{parent.key}": find_frequent_values(
            batch[child.name], parent.key
        )
        for child, parent in FOREIGN_KEYS
    }
    return union_with_label(hot_keys_by_column, "source_column")

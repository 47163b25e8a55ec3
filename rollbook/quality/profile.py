"""Exact column statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rollbook.functions.text import quoted
from rollbook.operators.frames import union_with_label, union_all
from rollbook.operators.layers import for_each_entity
from rollbook.operators.skew import transform_per_key
from rollbook.session import run_concurrently
from rollbook.sources.tables import read_batch


def profile_table(df: DataFrame) -> DataFrame:
    """Compute each column's null count, distinct count, min, max, maximum length and most frequent value.

    Integers are ordered numerically and all other types as strings. Every statistic is derived from the column's
    value counts. Frequent values are aggregated map-side. The rest, whose cardinality may be as high as the
    row count, are first repartitioned into tasks of bounded size.
    """

    def count_values(column_index: int) -> DataFrame:
        field = df.schema[column_index]
        name, data_type = (
            ("number", "long")
            if isinstance(field.dataType, IntegralType)
            else ("text", "string")
        )
        values_df = df.select(F.col(quoted(field.name)).cast(data_type).alias(name))
        return transform_per_key(
            values_df, name, lambda rows_df: rows_df.groupBy(name).count()
        ).withColumn("column_no", F.lit(column_index))

    def format_value(value: Column) -> Column:
        return F.coalesce(value["text"], value["number"].cast("string"))

    # Seed every column with a zero count so that an empty table still yields one row per column.
    zero_counts_df = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        F.col("id").cast("int").alias("column_no"),
        F.lit(None).cast("long").alias("number"),
        F.lit(None).cast("string").alias("text"),
        F.lit(0).alias("count"),
    )
    counts_df = union_all(
        [
            zero_counts_df,
            *run_concurrently(df.sparkSession, count_values, range(len(df.columns))),
        ]
    )
    is_not_null = F.col("number").isNotNull() | F.col("text").isNotNull()
    value = F.when(is_not_null, F.struct("number", "text"))
    most_frequent = F.min(
        F.when(
            is_not_null, F.struct((-F.col("count")).alias("rarity"), "number", "text")
        )
    )
    return (
        counts_df.groupBy("column_no")
        .agg(
            F.get(F.lit(df.columns), F.col("column_no")).alias("column_name"),
            F.sum("count").alias("row_count"),
            F.sum(F.when(~is_not_null, F.col("count"))).alias("null_values"),
            F.count_if(is_not_null).alias("distinct_values"),
            format_value(F.min(value)).alias("min_value"),
            format_value(F.max(value)).alias("max_value"),
            F.max(F.length(format_value(value))).cast("long").alias("max_length"),
            format_value(most_frequent).alias("top_value"),
            (-most_frequent["rarity"]).alias("top_rows"),
        )
        .drop("column_no")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the batch's raw tables."""
    batch = read_batch(spark, data_dir)
    return union_with_label(
        for_each_entity(spark, lambda entity: profile_table(batch[entity.name])),
        "table_name",
    )

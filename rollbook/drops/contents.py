"""Inspect the contents of delivered files using the same parsing rules as the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.entities import ATTENDANCE, COLUMN_TYPES
from rollbook.functions import csv_text
from rollbook.functions.file_names import extract_entity
from rollbook.functions.marks import parse_text_presence_flag
from rollbook.operators.records import column_tallies, is_data, parse_records, value_of
from rollbook.operators.skew import with_group_aggregates
from rollbook.sources.tables import read_table


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all well-formed snapshot records, with required columns resolved by header name as strings."""
    parsed = parse_records(read_table(spark, data_dir, "drop_records"))
    return parsed.filter(is_data()).select(
        "path", "record_no", "entity", *map(value_of, COLUMN_TYPES)
    )


def infer_schemas(records: DataFrame) -> DataFrame:
    """Infer the narrowest compatible type and count null and non-null values for each file and column."""
    return (
        column_tallies(parse_records(records))
        .groupBy(
            "path",
            (F.col("column_index") + 1).cast("long").alias("column_no"),
            "column_name",
        )
        .agg(
            csv_text.narrowest_type(F.bit_and("fit")).alias("column_type"),
            F.sum("null_values").alias("null_values"),
            F.sum("filled_values").alias("filled_values"),
        )
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema that the raw layer would infer for each delivered file."""
    return infer_schemas(read_table(spark, data_dir, "drop_records"))


def summarize_presence_flags(records: DataFrame) -> DataFrame:
    """Return the record count and parsed boolean for each attendance file and raw presence flag value."""
    flag_counts = (
        parse_records(records.filter(extract_entity() == ATTENDANCE.name))
        .filter(is_data() & F.array_contains("header", "is_present"))
        .groupBy("path", value_of("is_present").alias("flag_text"))
        .agg(F.count("*").alias("records"))
    )
    flag = F.col("flag_text")
    column_type = csv_text.narrowest_type(F.col("fit"))
    return with_group_aggregates(
        flag_counts, ["path"], fit=(F.bit_and, csv_text.compatible_type_mask(flag))
    ).select(
        "path",
        flag,
        column_type.alias("column_type"),
        parse_text_presence_flag(flag, column_type).alias("is_present"),
        "records",
    )


def cast_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the load casts presence flags. One text value makes it a string column, so all count as present."""
    return summarize_presence_flags(read_table(spark, data_dir, "drop_records"))

"""Run the load's validation checks on every delivered file so that sites can fix errors early."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.manifest import entity_files
from rollbook.operators.records import (
    file_headers,
    has_bad_period,
    has_null_key,
    parse_records,
)
from rollbook.operators.validation import check_files
from rollbook.sinks.warehouse import Warehouse
from rollbook.sources.scratch import materialize, scratch_scope
from rollbook.sources.tables import read_table, read_tables


def validate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violations and the first failed check for each snapshot file."""
    listing, records = read_tables(spark, data_dir, "drop_files", "drop_records")
    check_results = check_files(entity_files(listing), parse_records(records))
    return check_results.select(
        "path",
        "entity",
        "data_records",
        "malformed_records",
        "missing_columns",
        "null_keys",
        "verdict",
    )


def check_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshot files with no data records, flagging those that have a header."""
    listing, records = read_tables(spark, data_dir, "drop_files", "drop_records")
    record_counts = records.filter(F.col("record_text") != "").groupBy("path").count()
    return (
        entity_files(listing)
        .join(record_counts, "path", "left")
        .filter(F.zeroifnull("count") <= 1)
        .select("path", "entity", F.col("count").isNotNull().alias("has_header"))
    )


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return required columns missing from each header, flagging mismatches in case or surrounding spaces."""
    headers = file_headers(read_table(spark, data_dir, "drop_records"))
    missing_columns = headers.withColumn("missing_column", F.explode("missing"))
    is_misspelled = F.exists(
        "header", lambda name: F.lower(F.trim(name)) == F.col("missing_column")
    )
    return missing_columns.select(
        "path", "entity", "missing_column", is_misspelled.alias("misspelled")
    )


def check_key_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null key count and first affected record number for each file with null keys."""
    null_key_records = parse_records(
        read_table(spark, data_dir, "drop_records")
    ).filter(has_null_key())
    return null_key_records.groupBy("path", "entity").agg(
        F.count("*").alias("null_keys"), F.min("record_no").alias("first_record_no")
    )


def quarantine_invalid_records(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Split data records into the ``accepted_records`` and ``quarantined_records`` tables; return the latter."""
    reason = (
        F.when(F.col("kind") == "malformed", "malformed")
        .when(has_null_key(), "null_key")
        .when(has_bad_period(), "bad_period")
    )
    data_rows = parse_records(records).filter(F.col("record_no") != F.col("header_no"))
    with scratch_scope(warehouse.spark):
        classified = materialize(
            data_rows.select(
                "path", "record_no", "entity", reason.alias("reason"), "record_text"
            )
        )
        warehouse.replace(
            "accepted_records",
            classified.filter(F.col("reason").isNull()).drop("reason"),
        )
        return warehouse.replace(
            "quarantined_records", classified.filter(F.col("reason").isNotNull())
        )


def csv_quarantine(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Quarantine records that would fail a load and return them with their rejection reasons."""
    return quarantine_invalid_records(
        read_table(spark, data_dir, "drop_records"), Warehouse(spark, warehouse)
    )

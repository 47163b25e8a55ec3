"""Track file deliveries and processing status using only the file listing and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.file_names import extract_entity, named_at
from rollbook.operators.manifest import (
    entity_files,
    check_batch_readiness,
    filter_loadable_files,
    get_latest_files,
)
from rollbook.sinks.ledger import Ledger
from rollbook.sources.scratch import create_workspace
from rollbook.sources.tables import read_table, read_tables


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all snapshot files with their file name timestamp and actual arrival time."""
    files = entity_files(read_table(spark, data_dir, "drop_files"))
    return files.select(
        "path",
        "folder",
        "entity",
        "modified_at",
        "size_bytes",
        named_at().alias("named_at"),
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest file per folder and entity, flagging folders that have all four entities."""
    is_complete = F.bool_and(F.col("path").isNotNull()).over(
        Window.partitionBy("folder")
    )
    return get_latest_files(read_table(spark, data_dir, "drop_files")).withColumn(
        "batch_complete", is_complete
    )


def batch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entities missing from each folder. Any missing entity fails that folder's load."""
    latest_files = get_latest_files(read_table(spark, data_dir, "drop_files"))
    return latest_files.filter(F.col("path").isNull()).select(
        "folder", F.col("entity").alias("missing_entity")
    )


def ledger_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to load each folder, skip it as already processed, or report a missing entity."""
    decisions = check_batch_readiness(
        *read_tables(spark, data_dir, "drop_files", "processed_files")
    )
    return decisions.select("folder", "decision", "entity", "new_files")


def ledger_scan(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Count ledger entries per path, initializing the ledger from ``processed_files`` if it does not exist."""
    return _count_ledger_entries(
        _open_ledger(read_table(spark, data_dir, "processed_files"), ledger).read()
    )


def ledger_append(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Record each folder's latest complete batch as processed and return the ledger with new paths flagged."""
    processed_files = read_table(spark, data_dir, "processed_files")
    stored_ledger = _open_ledger(processed_files, ledger)
    stored_ledger.record(latest_snapshot(spark, data_dir).filter("batch_complete"))
    existing_paths = (
        processed_files.select("filename").distinct().withColumn("is_new", F.lit(False))
    )
    return (
        _count_ledger_entries(stored_ledger.read())
        .join(existing_paths, "filename", "left")
        .fillna(True, "is_new")
    )


def classify_file_states(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Assign each snapshot file and ledger path a ``state``: vanished, processed, empty, waiting or superseded."""
    entry_counts = _count_ledger_entries(ledger).toDF("path", "ledger_entries")
    latest_files = (
        filter_loadable_files(listing)
        .groupBy("folder", "entity")
        .agg(F.max(F.struct("modified_at", "path"))["path"].alias("path"))
        .select("path", F.lit(True).alias("is_newest"))
    )
    in_ledger = F.col("ledger_entries").isNotNull()
    state = (
        F.when(F.col("modified_at").isNull(), "vanished")
        .when(in_ledger, "processed")
        .when(F.col("size_bytes") <= 0, "empty")
        .when(F.col("is_newest"), "waiting")
        .otherwise("superseded")
    )
    return (
        listing.join(latest_files, "path", "left")
        .join(entry_counts, "path", "full")
        .filter(in_ledger | extract_entity().isNotNull())
        .select(
            "path",
            state.alias("state"),
            F.zeroifnull("ledger_entries").alias("ledger_entries"),
            "modified_at",
        )
    )


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the file listing with the ledger and return each file's processing state."""
    return classify_file_states(
        *read_tables(spark, data_dir, "drop_files", "processed_files")
    )


def _open_ledger(processed_files: DataFrame, location: str | None) -> Ledger:
    spark = processed_files.sparkSession
    return Ledger(
        spark, location or f"{create_workspace(spark, 'ledger')}/ledger"
    ).create_if_absent(processed_files)


def _count_ledger_entries(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("filename").agg(F.count("*").alias("entries"))

"""Detect schema drift and duplicate deliveries across snapshots of the same folder and entity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.text import format_sorted_list
from rollbook.operators.manifest import entity_files
from rollbook.operators.records import CHUNK, chunked, file_headers
from rollbook.operators.sequences import add_row_positions
from rollbook.operators.skew import with_group_aggregates
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import read_tables

_SERIES_KEYS = ["folder", "entity"]


def detect_header_changes(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Return files whose header differs from the previous delivery for the same folder and entity."""
    files = (
        entity_files(listing)
        .join(file_headers(records).select("path", "header"), "path")
        .drop("size_bytes")
    )
    ranked_files = add_row_positions(files, _SERIES_KEYS, ["modified_at", "path"])
    previous_files = ranked_files.select(
        *_SERIES_KEYS,
        (F.col("position") + 1).alias("position"),
        F.col("path").alias("previous_path"),
        F.col("header").alias("previous_header"),
    )
    return (
        ranked_files.join(previous_files, [*_SERIES_KEYS, "position"])
        .filter(F.col("header") != F.col("previous_header"))
        .select(
            "path",
            "previous_path",
            format_sorted_list(F.array_except("header", "previous_header")).alias(
                "added_columns"
            ),
            format_sorted_list(F.array_except("previous_header", "header")).alias(
                "removed_columns"
            ),
        )
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect header changes between consecutive snapshots, which would alter the table schema on overwrite."""
    return detect_header_changes(
        *read_tables(spark, data_dir, "drop_files", "drop_records")
    )


def find_duplicate_deliveries(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Return files whose non-blank records match, in order, an earlier file for the same folder and entity.

    Each file's digest is a 240-bit sum over the SHA-256 of each record and its position. Sums support
    map-side aggregation, so a file's records are never collected in one place. Row numbering requires
    a shuffle, so it only runs on candidate files that match another file on a cheaper checksum.
    """
    candidates = (
        chunked(records)
        .join(_get_duplicate_candidate_chunks(listing, records), CHUNK)
        .drop("chunk")
    )
    digests = materialize(
        add_row_positions(candidates, ["path"], ["record_no"])
        .withColumn("sha", F.sha2(F.concat_ws(":", "position", "record_text"), 256))
        .groupBy(*_SERIES_KEYS, "path", "modified_at")
        .agg(
            F.count("*").alias("records"),
            F.array(*map(_sum_hash_slice, range(1, 60, 15))).alias("digest"),
        )
    )
    return (
        with_group_aggregates(
            digests,
            [*_SERIES_KEYS, "records", "digest"],
            first=(F.min, F.struct("modified_at", "path")),
        )
        .filter(F.col("path") != F.col("first.path"))
        .select("path", F.col("first.path").alias("original_path"), "records")
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots redelivered under a new name, which a path-based ledger treats as new data."""
    return find_duplicate_deliveries(
        *read_tables(spark, data_dir, "drop_files", "drop_records")
    )


def _get_duplicate_candidate_chunks(
    listing: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the chunks of files that match another file on record count and an order-independent checksum."""
    per_file = Window.partitionBy("path")
    chunks = materialize(
        chunked(records)
        .groupBy(*CHUNK)
        .agg(
            F.count("*").alias("records"),
            F.bit_xor(F.xxhash64("record_text")).alias("checksum"),
        )
        .withColumns(
            {
                "records": F.sum("records").over(per_file),
                "checksum": F.bit_xor("checksum").over(per_file),
            }
        )
        .join(entity_files(listing).drop("size_bytes"), "path")
    )
    with_path_bounds = with_group_aggregates(
        chunks,
        [*_SERIES_KEYS, "records", "checksum"],
        low=(F.min, "path"),
        high=(F.max, "path"),
    )
    return with_path_bounds.filter(F.col("low") != F.col("high")).select(
        *CHUNK, *_SERIES_KEYS, "modified_at"
    )


def _sum_hash_slice(start: int) -> Column:
    """Return the exact sum of a 15-hex-digit (60-bit) slice of each record's hash."""
    return F.sum(
        F.conv(F.substring("sha", start, 15), 16, 10).cast("long").cast("decimal(28,0)")
    )

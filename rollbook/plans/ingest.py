"""Ingest and inspect the raw files in all drop folders, independently of any load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.file_names import extract_entity
from rollbook.sinks.warehouse import Warehouse
from rollbook.sources.csv_files import read_lines_recursive, read_records
from rollbook.sources.csv_lines import uri_to_listing_path
from rollbook.sources.scratch import scratch_scope


def ingest_drop_folders(landing_zone: str, warehouse: Warehouse) -> DataFrame:
    """Losslessly ingest every snapshot file under ``landing_zone`` into the ``drop_records`` table.

    Concatenating a file's ``record_text`` values in order, each followed by a line feed, reproduces the file.
    """
    with scratch_scope(warehouse.spark):
        records = read_records(warehouse.spark, landing_zone, verbatim=True)
        return warehouse.replace(
            "drop_records", records.filter(extract_entity().isNotNull())
        )


def find_encoding_errors(spark: SparkSession, landing_zone: str) -> DataFrame:
    """Return the ``path`` and ``bad_lines`` count of each snapshot file under ``landing_zone`` with invalid UTF-8."""
    invalid_lines = read_lines_recursive(spark, landing_zone).filter(
        ~F.is_valid_utf8("line")
    )
    counts = invalid_lines.groupBy("uri").agg(F.count("*").alias("bad_lines"))
    return counts.select(uri_to_listing_path(), "bad_lines").filter(
        extract_entity().isNotNull()
    )

"""Input tables stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.entities import ENTITY_NAMES, Batch
from rollbook.session import run_concurrently


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, running their file listing and schema inference concurrently."""
    return run_concurrently(
        spark, lambda name: read_table(spark, data_dir, name), names
    )


def read_batch(spark: SparkSession, data_dir: str, prefix: str = "") -> Batch:
    """Read the four tables of the current batch, or of the previous batch with ``prefix="prior_"``."""
    return dict(
        zip(
            ENTITY_NAMES,
            read_tables(spark, data_dir, *(prefix + name for name in ENTITY_NAMES)),
        )
    )


def read_report_inputs(
    spark: SparkSession, data_dir: str, prefix: str = ""
) -> list[DataFrame]:
    """Read the report's input tables: attendance, enrollments and courses."""
    return read_tables(
        spark,
        data_dir,
        f"{prefix}attendance",
        f"{prefix}enrollments",
        f"{prefix}courses",
    )

"""Transformations from raw snapshots to the operational data store (ODS)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rollbook.entities import ATTENDANCE, ENTITIES, ENTITY_NAMES, Batch, Entity
from rollbook.functions.marks import parse_typed_presence_flag
from rollbook.session import run_concurrently


def ods_attendance(raw_df: DataFrame) -> DataFrame:
    """Deduplicate attendance marks and convert ``is_present`` to a boolean.

    Deduplication runs before the conversion, so marks that differ only in flag values 1 and 2 are both kept.
    """
    return raw_df.distinct().withColumn(
        "is_present", parse_typed_presence_flag(raw_df.schema["is_present"].dataType)
    )


def to_ods(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Deduplicate an entity's rows on all columns. Rows that share a key but differ elsewhere are all kept."""
    return ods_attendance(raw_df) if entity is ATTENDANCE else raw_df.distinct()


def for_each_entity(spark: SparkSession, func: Callable[[Entity], DataFrame]) -> Batch:
    """Run ``func``, which triggers Spark jobs, concurrently for all four entities."""
    return dict(zip(ENTITY_NAMES, run_concurrently(spark, func, ENTITIES)))

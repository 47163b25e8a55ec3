"""Tables maintained from a stream of file arrivals, such as the output of `watch_files`."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.entities import ENTITY_NAMES
from rollbook.operators.manifest import (
    ALL_ENTITIES_MASK,
    entity_bit,
    filter_loadable_files,
    with_processed_flag,
)
from rollbook.sinks.keyed_table import KeyedTable
from rollbook.sinks.warehouse import Warehouse
from rollbook.streaming.runner import for_each_batch, merge_batch

LISTING_SCHEMA = "path string, modified_at timestamp, size_bytes bigint"

FOLDER_STATUS = "folder_status"
UPLOAD_SLOTS = "upload_slots"
UPLOAD_SESSIONS = "upload_sessions"


def folder_status(warehouse: Warehouse) -> KeyedTable:
    """Return the table maintained by `watch_folders`."""
    return warehouse.keyed(FOLDER_STATUS, ["folder"])


def watch_folders(
    arrivals: DataFrame,
    ledger: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Track, per folder, the entities that have no file or whose latest file is already processed.

    A folder is ready when every entity's latest file is unprocessed.
    """

    def entity_if_missing(entity: str) -> Column:
        latest_file = F.max(
            F.when(
                F.col("entity") == entity, F.struct("modified_at", "path", "processed")
            )
        )
        return F.when(~latest_file["processed"].eqNullSafe(False), entity)

    updates = (
        with_processed_flag(filter_loadable_files(arrivals), ledger)
        .groupBy("folder")
        .agg(
            F.count("*").alias("files_seen"),
            F.max("modified_at").alias("last_modified_at"),
            F.concat_ws(",", *map(entity_if_missing, ENTITY_NAMES)).alias(
                "waiting_for"
            ),
        )
        .withColumn("ready", F.col("waiting_for") == "")
    )
    return for_each_batch(
        updates,
        partial(merge_batch, folder_status(warehouse)),
        warehouse,
        FOLDER_STATUS,
        interval,
    )


def upload_sessions(warehouse: Warehouse) -> KeyedTable:
    """Return the table maintained by `track_sessions`. All sessions of a folder are replaced together."""
    return warehouse.keyed(UPLOAD_SESSIONS, ["folder"])


def track_sessions(
    arrivals: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    gap_minutes: int = 30,
) -> StreamingQuery:
    """Sessionize each folder's uploads, starting a new session after a gap longer than ``gap_minutes``.

    Spark's session windows must either drop late files or emit all sessions in every batch. Instead, the
    state holds aggregates per time slot. A slot is as long as the gap, so its files belong to one session.
    Each micro-batch re-sessionizes only the affected folders, so a late file can still merge two sessions.
    """
    gap_micros = gap_minutes * 60 * 1_000_000
    slots_table = warehouse.keyed(UPLOAD_SLOTS, ["folder", "slot"])
    modified_micros = F.unix_micros("modified_at")
    files = filter_loadable_files(arrivals).select(
        "folder",
        (modified_micros - F.pmod(modified_micros, F.lit(gap_micros))).alias("slot"),
        F.col("modified_at").alias("started_at"),
        F.col("modified_at").alias("ended_at"),
        F.lit(1).alias("files_seen"),
        F.col("size_bytes").alias("total_bytes"),
        entity_bit().alias("entities"),
    )

    def process_batch(changed_slots: DataFrame, batch_id: int) -> None:
        merge_batch(slots_table, changed_slots, batch_id)
        affected_slots = slots_table.read().join(
            slots_table.changes(batch_id), "folder", "left_semi"
        )
        upload_sessions(warehouse).merge(
            _sessionize_slots(affected_slots, gap_micros), batch_id
        )

    return for_each_batch(
        _aggregate_uploads(files, "slot"),
        process_batch,
        warehouse,
        UPLOAD_SESSIONS,
        interval,
    )


def _aggregate_uploads(uploads: DataFrame, group_key: str) -> DataFrame:
    return uploads.groupBy("folder", group_key).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("files_seen").alias("files_seen"),
        F.sum("total_bytes").alias("total_bytes"),
        F.bit_or("entities").alias("entities"),
    )


def _sessionize_slots(slots: DataFrame, gap_micros: int) -> DataFrame:
    """Merge time slots into sessions. Slots per folder are bounded by the time range, regardless of file count."""
    folder_window = Window.partitionBy("folder").orderBy("slot")
    idle_micros = F.unix_micros("started_at") - F.unix_micros(
        F.lag("ended_at").over(folder_window)
    )
    numbered = slots.withColumn("after_gap", idle_micros > gap_micros).withColumn(
        "session_no", F.count_if("after_gap").over(folder_window)
    )
    sessions = _aggregate_uploads(numbered, "session_no").withColumn(
        "whole_batch", F.col("entities") == ALL_ENTITIES_MASK
    )
    return sessions.drop("session_no", "entities")

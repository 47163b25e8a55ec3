"""Trigger the load automatically when files arrive."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.file_names import extract_entity
from rollbook.operators.validation import InvalidSnapshot
from rollbook.plans.load import MissingSnapshot, run_load
from rollbook.sinks.database import Database
from rollbook.sinks.warehouse import Warehouse
from rollbook.sources.listing import watch_files
from rollbook.streaming.runner import for_each_batch

log = logging.getLogger(__name__)


def load_on_arrival(
    spark: SparkSession,
    drop_folder: str,
    warehouse: str,
    export_folder: str,
    ledger: str,
    interval: str | None = None,
    *,
    database: Database | None = None,
    clock: Callable[[], datetime] = datetime.now,
) -> StreamingQuery:
    """Watch a drop folder and call `run_load` whenever new snapshot files arrive.

    The stream is only a trigger. The ledger determines what to load, so a restart never loads a
    batch twice. Incomplete or invalid batches are logged and the query continues; any other error
    stops it, and the load is retried on restart. Files must appear atomically (e.g. via a rename),
    and only new file names count as arrivals.
    """

    def try_load(new_files: DataFrame, _batch_id: int) -> None:
        if new_files.isEmpty():
            return
        try:
            result = run_load(
                spark,
                drop_folder,
                warehouse,
                export_folder,
                ledger,
                clock(),
                database=database,
            )
            log.info("batch %s", result.status)
        except MissingSnapshot as error:
            log.info("waiting for %s", error.entity)
        except InvalidSnapshot as error:
            log.error("batch rejected: %s", error)

    snapshots = watch_files(spark, drop_folder).filter(extract_entity().isNotNull())
    return for_each_batch(
        snapshots, try_load, Warehouse(spark, warehouse), "drop_folder_watch", interval
    )

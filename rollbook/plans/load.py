"""Load one drop folder's latest CSV snapshots into the warehouse, export the report and update the ledger."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rollbook.entities import ENTITIES, ENTITY_NAMES, Batch, Entity
from rollbook.functions.file_names import file_name
from rollbook.operators.manifest import check_batch_readiness
from rollbook.operators.validation import InvalidSnapshot, validate_snapshot
from rollbook.plans.layers import create_raw_tables, store_ods, store_raw, store_report
from rollbook.plans.publish import create_database_tables, named_tables, publish
from rollbook.session import run_concurrently
from rollbook.sinks.csv_export import export_report
from rollbook.sinks.database import Database
from rollbook.sinks.ledger import Ledger
from rollbook.sinks.warehouse import Warehouse
from rollbook.sources.csv_files import ParsedCsv, UnreadableCsv, parse_csv, read_csv
from rollbook.sources.listing import list_files
from rollbook.sources.scratch import scratch_scope
from rollbook.sources.storage import Storage

log = logging.getLogger(__name__)


class MissingSnapshot(FileNotFoundError):
    """Raised when the drop folder has no snapshot file for an entity."""

    def __init__(self, entity: str, folder: str) -> None:
        super().__init__(f"{entity}: {folder} holds no {entity}_*.csv")
        self.entity = entity


@dataclass(frozen=True)
class LoadResult:
    """Result of a load. ``status`` is 'loaded' or 'skipped'; ``files`` (by entity) and ``export`` are set if loaded."""

    status: str
    files: Mapping[str, str] = field(default_factory=dict)
    export: str | None = None


def run_load(
    spark: SparkSession,
    drop_folder: str,
    warehouse_path: str,
    export_folder: str,
    ledger_path: str,
    run_time: datetime | None = None,
    *,
    database: Database | None = None,
    on_step: Callable[[str], None] = lambda step: log.info("finished step: %s", step),
) -> LoadResult:
    """Load the latest file for each entity, unless any of the four has already been loaded.

    Raises `MissingSnapshot` or `InvalidSnapshot` before any data is modified. The ledger is written
    last, so a run interrupted at any point can be recovered by rerunning it. If ``database`` is given,
    all nine tables are also published there. ``on_step`` is called after each completed step:
    'validate', 'raw', 'ods', 'report', 'database', 'export' and 'ledger'.
    """
    ledger = Ledger(spark, ledger_path).create_if_absent()
    warehouse = Warehouse(spark, warehouse_path)
    create_raw_tables(warehouse)
    if database:
        create_database_tables(spark, database)

    files = select_batch_files(spark, drop_folder, ledger)
    if not files:
        return LoadResult("skipped")

    with scratch_scope(spark):
        batch = read_valid_batch(spark, files)
        on_step("validate")
        raw = store_raw(warehouse, batch)
    on_step("raw")
    ods = store_ods(warehouse, raw)
    on_step("ods")
    report = store_report(warehouse, ods)
    on_step("report")
    if database:
        publish(database, named_tables(raw, ods, report))
        on_step("database")
    export_path = export_report(report, export_folder, run_time or datetime.now())
    on_step("export")
    ledger.record(
        spark.range(1, numPartitions=1).select(
            F.explode(F.lit(list(files.values()))).alias("path")
        )
    )
    on_step("ledger")
    return LoadResult("loaded", files, export_path)


def import_ledger(
    spark: SparkSession, csv_path: str, drop_folder: str, ledger_path: str
) -> None:
    """Import a legacy system's processed files into the ledger from a CSV file with a ``filename`` column.

    The files are assumed to be in ``drop_folder``, regardless of their original location.
    """
    processed_files = read_csv(spark, csv_path, text_columns=["filename"]).dropna(
        subset="filename"
    )
    folder = Storage(spark, drop_folder).qualified(drop_folder)
    paths = processed_files.select(
        F.concat_ws("/", F.lit(folder), file_name("filename")).alias("path")
    )
    Ledger(spark, ledger_path).create_if_absent().record(paths)


def select_batch_files(
    spark: SparkSession, drop_folder: str, ledger: Ledger
) -> dict[str, str]:
    """Return the path of each entity's latest file, or an empty dict if any of them was already processed."""
    readiness = check_batch_readiness(
        list_files(spark, drop_folder), ledger.read()
    ).first()
    if readiness is None or readiness.decision == "missing":
        raise MissingSnapshot(
            readiness.entity if readiness else ENTITY_NAMES[0], drop_folder
        )
    if readiness.decision == "skip":
        log.info(
            "nothing to load: %s is in the ledger",
            readiness[f"{readiness.entity}_path"],
        )
        return {}
    return {name: readiness[f"{name}_path"] for name in ENTITY_NAMES}


def read_valid_batch(spark: SparkSession, files: Mapping[str, str]) -> Batch:
    """Read all four files, then validate them, raising the error of the first entity that fails."""

    def parse_snapshot(entity: Entity) -> ParsedCsv:
        try:
            return parse_csv(spark, files[entity.name])
        except UnreadableCsv as error:
            raise InvalidSnapshot(entity.name, "unreadable", str(error)) from error

    snapshots = dict(zip(ENTITIES, run_concurrently(spark, parse_snapshot, ENTITIES)))
    for entity, snapshot in snapshots.items():
        validate_snapshot(snapshot, entity)
    return {entity.name: snapshot.table for entity, snapshot in snapshots.items()}

"""Backfill history from every file the sites have delivered."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.entities import ENTITY_NAMES
from rollbook.operators.manifest import (
    ALL_ENTITIES_MASK,
    entity_bit,
    unpivot_batch_files,
    filter_loadable_files,
)
from rollbook.operators.records import parse_records
from rollbook.operators.sequences import (
    RUN_LENGTH,
    run_state_machine,
    add_row_positions,
)
from rollbook.operators.validation import check_batches, check_files
from rollbook.plans.sites import BulkLoad, load_batches
from rollbook.sinks.ledger import Ledger
from rollbook.sinks.warehouse import Warehouse
from rollbook.sources.scratch import materialize, materialize_with_metrics
from rollbook.sources.tables import read_table, read_tables

SITE_BATCH_KEYS = ("folder", "batch_no")


def plan_batches(listing: DataFrame, run_length: int = RUN_LENGTH) -> DataFrame:
    """Return the batches that the readiness check would have released had it run on every file arrival.

    A file is unprocessed if and only if it arrived after the last release. The only state needed is therefore
    the set of entities that have arrived since then, and a batch is released whenever that set is complete.
    """
    paths = [
        F.max(F.when(F.col("entity") == name, F.col("path"))).alias(name)
        for name in ENTITY_NAMES
    ]
    arrivals = (
        filter_loadable_files(listing)
        .groupBy("folder", "modified_at")
        .agg(F.bit_or(entity_bit()).alias("new"), *paths)
    )
    numbered, metrics = materialize_with_metrics(
        add_row_positions(arrivals, ["folder"], ["modified_at"]),
        longest=F.zeroifnull(F.max("position")) + 1,
    )
    # Bitmasks 0 to 14 are the incomplete states. The full mask, 15, counts one release and wraps to 0.
    transition = F.array(
        *(F.col("new").bitwiseOR(seen_mask) for seen_mask in range(ALL_ENTITIES_MASK))
    )
    steps = numbered.withColumn("transition", transition)

    def get_latest_path(name: str) -> Column:
        return F.max_by(
            name, F.when(F.col(name).isNotNull(), F.col("modified_at"))
        ).alias(f"{name}_path")

    return (
        run_state_machine(
            steps, ["folder"], ALL_ENTITIES_MASK, metrics["longest"], run_length
        )
        .groupBy(
            "folder", (F.expr(f"state div {ALL_ENTITIES_MASK}") + 1).alias("batch_no")
        )
        .agg(
            F.bit_or("new").alias("seen"),
            F.max("modified_at").alias("released_at"),
            *map(get_latest_path, ENTITY_NAMES),
        )
        .filter(F.col("seen") == ALL_ENTITIES_MASK)
        .drop("seen")
    )


def run_backfill(
    listing: DataFrame,
    records: DataFrame,
    warehouse: Warehouse,
    export_folder: str,
    ledger: Ledger,
    run_time: datetime | None = None,
) -> BulkLoad:
    """Load every planned batch into the ``backfill_`` tables, keyed by folder and batch number.

    Delivery order determines each batch's files and number. Batches are full snapshots, so once
    planned they are independent and are loaded together. A batch that fails validation writes no rows.
    """
    files = unpivot_batch_files(materialize(plan_batches(listing)), SITE_BATCH_KEYS)
    ledger.create_if_absent()
    return load_batches(
        files,
        records,
        SITE_BATCH_KEYS,
        "backfill_",
        warehouse,
        export_folder,
        ledger,
        run_time,
    )


def backfill_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each folder's file history into the successive batches that the readiness check releases."""
    return plan_batches(read_table(spark, data_dir, "drop_files"))


def backfill_reports(
    spark: SparkSession, data_dir: str, warehouse_path: str | None = None
) -> DataFrame:
    """Load every historical batch from every site and return each batch's weekly report."""
    listing, records = read_tables(spark, data_dir, "drop_files", "drop_records")
    warehouse = Warehouse(spark, warehouse_path)
    ledger = Ledger(spark, warehouse.location("backfill_ledger"))
    return run_backfill(
        listing, records, warehouse, warehouse.location("backfill_exports"), ledger
    ).report


def backfill_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status of each historical batch, which explains any gaps in the backfilled reports."""
    listing, records = read_tables(spark, data_dir, "drop_files", "drop_records")
    batch_keys = (*SITE_BATCH_KEYS, "released_at")
    files = unpivot_batch_files(materialize(plan_batches(listing)), batch_keys)
    return check_batches(check_files(files, parse_records(records, files)), batch_keys)

"""Track the history that a table overwrite loses: attendance changes, report restatements and enrollment periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.entities import ATTENDANCE, ENROLLMENTS, REPORT_KEYS
from rollbook.operators.report import format_report, compute_weekly_counts
from rollbook.sinks.keyed_table import KeyedTable
from rollbook.sinks.warehouse import Warehouse
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import read_report_inputs, read_table

# Rows sharing an attendance_id are deduplicated by keeping the one that sorts highest on these columns.
_MARK_PRECEDENCE = ("semester_id", "week_id", "is_present", "enrollment_id")


def merge_attendance(table: KeyedTable, snapshot: DataFrame, batch_no: int) -> None:
    """Merge a full snapshot into a table keyed by ``attendance_id``, writing only the rows that changed.

    Ids missing from the snapshot are soft-deleted and keep their values. Merging an already
    applied ``batch_no`` is a no-op, so an interrupted job can safely be rerun.
    """
    mark = F.struct(*_MARK_PRECEDENCE)
    incoming = snapshot.groupBy("attendance_id").agg(F.max(mark).alias("new"))
    if table.exists():
        existing = (
            table.read()
            .filter(F.col("merge_state") != "deleted")
            .select("attendance_id", mark.alias("old"))
        )
    else:
        existing = incoming.limit(0).withColumnRenamed("new", "old")
    old, new = F.col("old"), F.col("new")
    merge_state = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old != new, "updated")
    )
    changes = (
        incoming.join(existing, "attendance_id", "full")
        .select(
            "attendance_id",
            F.coalesce(new, old).alias("mark"),
            merge_state.alias("merge_state"),
        )
        .filter(F.col("merge_state").isNotNull())
        .select(
            "attendance_id",
            "mark.*",
            "merge_state",
            F.lit(batch_no).cast("long").alias("batch_no"),
        )
    )
    table.merge(changes, batch_no)


def merged_attendance(table: KeyedTable) -> DataFrame:
    """Return the stored attendance rows with their state in the latest merge; soft-deleted rows stay 'deleted'."""
    is_unchanged = (F.col("batch_no") < table.next_version() - 1) & (
        F.col("merge_state") != "deleted"
    )
    merge_state = F.when(is_unchanged, "unchanged").otherwise(F.col("merge_state"))
    return table.read().select(*ATTENDANCE.columns, merge_state.alias("merge_state"))


def refresh_report(table: KeyedTable, report: DataFrame, batch_no: int) -> DataFrame:
    """Upsert and delete stored report rows to match ``report``, and return those changes.

    Idempotent: repeating a ``batch_no`` modifies nothing and returns the same changes.
    """
    existing = table.read() if table.exists() else report.limit(0)
    old = F.col("prior_pct")
    new = F.col("attendance_pct")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old != new, "restated")
    )
    changes = (
        report.join(
            existing.select(*REPORT_KEYS, new.alias("prior_pct")),
            list(REPORT_KEYS),
            "full",
        )
        .select(*REPORT_KEYS, change_type.alias("change_type"), old, new)
        .filter(F.col("change_type").isNotNull())
    )
    table.merge(changes, batch_no, delete_when=F.col("change_type") == "removed")
    return table.changes(batch_no, with_deletions=True)


def build_validity_periods(snapshots: DataFrame, columns: list[str]) -> DataFrame:
    """Build SCD Type 2 history: one row per version (``columns``) and run of consecutive snapshots containing it."""
    # The calendar has one row per snapshot, regardless of snapshot size. Materialize it so Spark knows it can broadcast it.
    time_window = Window.orderBy("snapshot_at")
    calendar = materialize(
        snapshots.select("snapshot_at")
        .distinct()
        .withColumns(
            {
                "snapshot_no": F.row_number().over(time_window),
                "next_at": F.lead("snapshot_at").over(time_window),
            }
        )
    )
    island_id = F.col("snapshot_no") - F.row_number().over(
        Window.partitionBy(*columns).orderBy("snapshot_no")
    )
    return (
        snapshots.select(*columns, "snapshot_at")
        .distinct()
        .join(calendar, "snapshot_at")
        .withColumn("run", island_id)
        .groupBy(*columns, "run")
        .agg(
            F.min("snapshot_at").alias("valid_from"),
            F.max_by("next_at", "snapshot_no").alias("valid_to"),
            F.count("*").alias("snapshots"),
        )
        .drop("run")
    )


def attendance_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_path: str | None = None,
    batch_no: int = 1,
) -> DataFrame:
    """Merge the prior and then the current attendance snapshot by id, and return the stored table.

    ``batch_no`` is the current batch number; batches already in the warehouse are not merged again.
    """
    table = Warehouse(spark, warehouse_path).keyed(
        "merged_attendance", ["attendance_id"]
    )
    merge_attendance(
        table, read_table(spark, data_dir, "prior_attendance"), batch_no - 1
    )
    merge_attendance(table, read_table(spark, data_dir, "attendance"), batch_no)
    return merged_attendance(table)


def report_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_path: str | None = None,
    batch_no: int = 1,
) -> DataFrame:
    """Store the prior batch's report, refresh it with the current batch, and return the changed rows.

    ``batch_no`` is the current batch number; batches already in the warehouse are not applied again.
    """
    table = Warehouse(spark, warehouse_path).keyed("refreshed_report", REPORT_KEYS)
    refresh_report(
        table,
        format_report(
            compute_weekly_counts(*read_report_inputs(spark, data_dir, "prior_"))
        ),
        batch_no - 1,
    )
    return refresh_report(
        table,
        format_report(compute_weekly_counts(*read_report_inputs(spark, data_dir))),
        batch_no,
    )


def enrollment_history(
    spark: SparkSession, data_dir: str, warehouse_path: str | None = None
) -> DataFrame:
    """Store and return the validity periods of each enrollment version."""
    periods = build_validity_periods(
        read_table(spark, data_dir, "enrollment_snapshots"), ENROLLMENTS.columns
    )
    return Warehouse(spark, warehouse_path).replace("enrollment_history", periods)

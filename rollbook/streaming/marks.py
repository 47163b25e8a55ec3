"""Tables maintained from a stream of attendance marks. Marks may be late, out of order or duplicated."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.entities import ATTENDANCE, REPORT_KEYS
from rollbook.functions.marks import attendance_pct, present, parse_typed_presence_flag
from rollbook.operators.frames import filled
from rollbook.operators.report import (
    aggregate_by_course,
    find_hot_enrollment_keys,
    to_mark_counts,
    sum_tallies,
)
from rollbook.sinks.keyed_table import KeyedTable
from rollbook.sinks.warehouse import Warehouse
from rollbook.sources.scratch import materialize, scratch_scope
from rollbook.streaming.runner import (
    append_batch,
    deduplicate_stream,
    for_each_batch,
    merge_batch,
)

MARK_SCHEMA = "attendance_id string, enrollment_id string, semester_id bigint, week_id bigint, is_present bigint"

LIVE_ODS = "live_ods_attendance"
LIVE_REPORT = "live_weekly_attendance"
ALERTS = "absence_alerts"
_ENROLLMENT_SEMESTER_KEYS = ["enrollment_id", "semester_id"]


def feed_ods(
    marks: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated marks to `LIVE_ODS`. Duplicates are dropped no matter how late they arrive."""
    write_batch = partial(append_batch, warehouse.location(LIVE_ODS))
    return for_each_batch(
        _deduplicate_marks(marks), write_batch, warehouse, LIVE_ODS, interval
    )


def read_live_ods(warehouse: Warehouse) -> DataFrame:
    """Read the table maintained by `feed_ods`."""
    return warehouse.read(LIVE_ODS).select(*ATTENDANCE.columns)


def get_live_report_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table maintained by `maintain_report`."""
    return warehouse.keyed(LIVE_REPORT, REPORT_KEYS)


def maintain_report(
    marks: DataFrame,
    enrollments: DataFrame,
    courses: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the weekly report, using static enrollments and courses.

    The stream itself only deduplicates. Each micro-batch is summed per enrollment and week, aggregated like
    a static table, and added to the existing counts of the affected groups. Materializing the sums first gives
    Spark size statistics, so a small batch is broadcast and the large tables are only scanned.
    """
    table = get_live_report_table(warehouse)
    courses, hot_enrollment_keys = materialize(
        courses.distinct()
    ), find_hot_enrollment_keys(enrollments)

    def process_batch(new_marks: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            mark_counts = materialize(sum_tallies(to_mark_counts(new_marks)))
            affected_enrollments = enrollments.join(
                mark_counts, "enrollment_id", "left_semi"
            )
            counts = aggregate_by_course(
                mark_counts,
                affected_enrollments.distinct(),
                courses,
                much_listed=hot_enrollment_keys,
            )
            if table.exists():
                counts = materialize(counts)
                existing_counts = (
                    table.read()
                    .join(counts, list(REPORT_KEYS), "left_semi")
                    .select(*counts.columns)
                )
                counts = (
                    existing_counts.union(counts)
                    .groupBy(*REPORT_KEYS)
                    .sum("marks", "present_marks")
                    .toDF(*counts.columns)
                )
            merge_batch(table, counts.select("*", attendance_pct()), batch_id)

    return for_each_batch(
        _deduplicate_marks(marks), process_batch, warehouse, LIVE_REPORT, interval
    )


def absence_alerts(warehouse: Warehouse) -> KeyedTable:
    """Return the table maintained by `maintain_alerts`."""
    return warehouse.keyed(ALERTS, _ENROLLMENT_SEMESTER_KEYS)


def maintain_alerts(
    marks: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    min_weeks: int = 3,
) -> StreamingQuery:
    """Maintain alerts for enrollments with at least ``min_weeks`` absent weeks since last present in a semester.

    The state per enrollment and semester is the last present week and the set of absent weeks, regardless of the
    number of marks. A late-arriving present mark can advance the last present week, shortening or clearing the alert.
    """
    last_present = F.col("last_present_week")
    absence_streak = F.filter(
        "absent_weeks", lambda week: last_present.isNull() | (week > last_present)
    )
    updates = (
        filled(marks, *_ENROLLMENT_SEMESTER_KEYS, "week_id")
        .groupBy(*_ENROLLMENT_SEMESTER_KEYS)
        .agg(
            F.max(F.when(present(), F.col("week_id"))).alias("last_present_week"),
            F.collect_set(F.when(~present(), F.col("week_id"))).alias("absent_weeks"),
        )
        # Groups with fewer absences have never raised an alert, so there is nothing to delete.
        .filter(F.size("absent_weeks") >= min_weeks)
        .select(
            *_ENROLLMENT_SEMESTER_KEYS,
            last_present,
            F.array_min(absence_streak).alias("absent_since_week"),
            F.size(absence_streak).cast("long").alias("weeks_absent"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(
            absence_alerts(warehouse),
            batch_df,
            batch_id,
            delete_when=F.col("weeks_absent") < min_weeks,
        )

    return for_each_batch(updates, process_batch, warehouse, ALERTS, interval)


def _deduplicate_marks(marks: DataFrame) -> DataFrame:
    """Deduplicate marks on their raw values, then convert ``is_present`` to a boolean."""
    return deduplicate_stream(marks).withColumn(
        "is_present", parse_typed_presence_flag(marks.schema["is_present"].dataType)
    )

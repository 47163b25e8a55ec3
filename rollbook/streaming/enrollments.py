"""Tables maintained from enrollment streams."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.entities import ATTENDANCE
from rollbook.operators.frames import filled, union_all
from rollbook.operators.skew import ROWS_PER_PARTITION, HotKeys, salted_join
from rollbook.session import run_concurrently
from rollbook.sinks.warehouse import Warehouse
from rollbook.streaming.runner import (
    append_files,
    get_checkpoint_folder,
    for_each_batch,
    merge_batch,
    store_distinct_rows,
)

ENROLLMENT_SCHEMA = "enrollment_id string, student_id string, course_id string"
SNAPSHOT_SCHEMA = f"{ENROLLMENT_SCHEMA}, snapshot_at timestamp"

MATCHED_MARKS = "matched_marks"
LATEST_ENROLLMENTS = "latest_enrollments"
# Maximum number of salt buckets for one enrollment's marks.
NUM_BUCKETS = 4096


def match_marks(
    marks: DataFrame,
    enrollments: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    lanes: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Join distinct marks to distinct enrollment rows, in any arrival order, and append them to `MATCHED_MARKS`.

    There is no watermark, so every distinct row must be retained. Rows are stored as Parquet tables and joined per
    micro-batch, because a state store would need several lookups and writes for each mark. Hot enrollment keys
    are salted into up to ``lanes`` buckets; that number can be changed on restart.
    """
    state_path = f"{get_checkpoint_folder(warehouse, MATCHED_MARKS)}_rows"

    def join_enrollments(
        marks_df: DataFrame, versions: DataFrame, is_large: bool
    ) -> DataFrame:
        hot_keys = replace(HotKeys.find(marks_df, "enrollment_id"), most_salts=lanes)
        # Skip the upfront shuffle for small batches, where one side of the join can be broadcast.
        join_input = hot_keys.spread(marks_df) if is_large else marks_df
        joined = salted_join(join_input, versions, ["enrollment_id"], hot_keys)
        return joined.select(*ATTENDANCE.columns, "student_id", "course_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.agg(
            *(F.count(side).alias(side) for side in batch_df.columns)
        ).first()

        def update_state(side: str) -> tuple[DataFrame, DataFrame]:
            side_df = filled(batch_df, side).select(f"{side}.*")
            return store_distinct_rows(
                f"{state_path}/{side}", side_df, counts[side], batch_id
            )

        sides = run_concurrently(warehouse.spark, update_state, ("mark", "version"))
        (old_marks, new_marks), (old_versions, new_versions) = sides
        matched = join_enrollments(
            new_marks,
            old_versions.union(new_versions),
            counts["mark"] > ROWS_PER_PARTITION,
        )
        if batch_id and not new_versions.isEmpty():
            matched = matched.union(
                join_enrollments(
                    old_marks, new_versions, counts["version"] > ROWS_PER_PARTITION
                )
            )
        append_files(warehouse.location(MATCHED_MARKS), matched, batch_id)

    sides = {"mark": marks, "version": enrollments}
    combined = union_all(
        filled(df, "enrollment_id").select(F.struct("*").alias(side))
        for side, df in sides.items()
    )
    return for_each_batch(combined, process_batch, warehouse, MATCHED_MARKS, interval)


def upsert_enrollments(
    snapshots: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert one row per enrollment from its latest snapshot. Snapshots may arrive out of order."""
    table = warehouse.keyed(LATEST_ENROLLMENTS, ["enrollment_id"])
    latest = F.max(F.struct("snapshot_at", "student_id", "course_id"))
    updates = snapshots.groupBy("enrollment_id").agg(
        latest["student_id"].alias("student_id"),
        latest["course_id"].alias("course_id"),
        F.min("snapshot_at").alias("first_seen_at"),
        latest["snapshot_at"].alias("last_seen_at"),
    )
    return for_each_batch(
        updates, partial(merge_batch, table), warehouse, LATEST_ENROLLMENTS, interval
    )


def read_current_enrollments(warehouse: Warehouse) -> DataFrame:
    """Read the table maintained by `upsert_enrollments`, setting ``is_active`` for rows in the latest snapshot.

    The flag is derived at read time, because storing it would rewrite every row whenever a new snapshot begins.
    """
    df = warehouse.keyed(LATEST_ENROLLMENTS, ["enrollment_id"]).read()
    return df.withColumn(
        "is_active", F.col("last_seen_at") == df.agg(F.max("last_seen_at")).scalar()
    )

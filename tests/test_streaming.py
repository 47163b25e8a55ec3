"""Tests for the streaming jobs, with a restart for every batch and forced batch replays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rollbook.sinks.keyed_table import KeyedTable
from rollbook.sinks.warehouse import Warehouse
from rollbook.sources.storage import Storage
from rollbook.streaming import arrivals, enrollments, marks
from rollbook.streaming.runner import (
    deduplicate_map_side,
    merge_batch,
    read_parquet_stream,
)
from rollbook.streaming.trigger import load_on_arrival
from tests.awkward import START
from tests.drop_folder import BATCH, RENAMED_BATCH, DropFolder
from tests.support import to_arrow_table, collect_multiset, collect_rows, shuffle_sizes


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def feeder(spark, tmp_path, warehouse):
    """Return a factory for functions that append rows to a job's input streams and run the job once."""

    def make_feed(job: Callable, *schemas: str) -> Callable[..., None]:
        input_dirs = [tmp_path / f"feed{i}" for i in range(len(schemas))]
        file_counter = count()

        def feed(*batches: list[tuple]) -> None:
            for input_dir, schema, rows in zip(input_dirs, schemas, batches):
                input_dir.mkdir(exist_ok=True)
                pq.write_table(
                    to_arrow_table(schema, rows),
                    input_dir / f"{next(file_counter)}.parquet",
                )
            streams = [
                read_parquet_stream(spark, str(input_dir), schema)
                for input_dir, schema in zip(input_dirs, schemas)
            ]
            job(*streams, warehouse).awaitTermination()

        return feed

    return make_feed


@contextmanager
def dying_after(owner: type, method: str) -> Iterator[None]:
    """Fail a job between the batch write and the checkpoint commit, so that a restart replays the batch."""
    original_method = getattr(owner, method)

    def write_then_fail(*args, **kwargs):
        original_method(*args, **kwargs)
        raise OSError("the job dies")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the job dies"
    ):
        patch.setattr(owner, method, write_then_fail)
        yield


def timestamp_at_minute(minutes: float):
    return START + timedelta(minutes=minutes)


def test_ods_deduplicates_across_batches(feeder, warehouse):
    feed = feeder(marks.feed_ods, marks.MARK_SCHEMA)
    feed([("a", None, None, 1, 1), ("a", None, None, 1, 1), ("b", "e", 1, 1, 0)])
    with dying_after(Storage, "rename"):
        feed([("a", None, None, 1, 1), ("a", None, None, 1, 2)])
    feed([("a", None, None, 1, 2)])
    assert collect_multiset(marks.read_live_ods(warehouse)) == {
        ("a", None, None, 1, True): 2,
        ("b", "e", 1, 1, False): 1,
    }


def test_live_report_counts_late_marks_and_replayed_batch_exactly_once(
    feeder, table, warehouse
):
    static_dfs = table("enrollments", [("e", "s", "c")] * 2), table(
        "courses", [("c", "Botany")]
    )
    feed = feeder(
        lambda stream, sink: marks.maintain_report(stream, *static_dfs, sink),
        marks.MARK_SCHEMA,
    )
    feed([("a", "e", 1, 1, 1), ("b", "e", 1, 2, None), ("c", "unknown", 1, 1, 0)])
    assert sorted(collect_rows(marks.get_live_report_table(warehouse).read())) == [
        (1, week, "Botany", 1, 1, 100.0) for week in (1, 2)
    ]
    with dying_after(KeyedTable, "merge"):
        feed([("a", "e", 1, 1, 1), ("d", "e", 1, 1, 0)])
    feed([("d", "e", 1, 1, 0), ("f", "e", 1, 1, 0)])
    assert sorted(collect_rows(marks.get_live_report_table(warehouse).read())) == [
        (1, 1, "Botany", 3, 1, 33.33),
        (1, 2, "Botany", 1, 1, 100.0),
    ]


def test_absence_alert_is_raised_shortened_and_cleared(feeder, warehouse):
    feed = feeder(marks.maintain_alerts, marks.MARK_SCHEMA)
    alerts_table = marks.absence_alerts(warehouse)
    feed([("a", "e", 1, week, 0) for week in (2, 2, 4, 5, 9, None)])
    assert collect_rows(alerts_table.read()) == [("e", 1, None, 2, 4)]
    feed([("b", "e", 1, 2, None)])
    assert collect_rows(alerts_table.read()) == [("e", 1, 2, 4, 3)]
    feed([("c", "e", 1, 4, 1)])
    assert collect_rows(alerts_table.read()) == []


def test_marks_are_buffered_until_enrollment_arrives(feeder, warehouse):
    schemas = marks.MARK_SCHEMA, enrollments.ENROLLMENT_SCHEMA
    lane_counts = iter([9, 4096])
    feed = feeder(
        lambda *inputs: enrollments.match_marks(*inputs, lanes=next(lane_counts)),
        *schemas,
    )
    early_marks = [(f"a{i}", "e", 1, None, None) for i in range(20)]
    late_marks = [("b", "e", 1, 2, 2)]
    feed(
        [*early_marks, ("x", None, 1, 1, 1), ("y", "never", 1, 1, 1)],
        [("e", None, "c1")],
    )
    feed(early_marks + late_marks, [("e", None, "c1"), ("e", "s", "c2")])
    expected = [
        mark + version
        for mark in early_marks + late_marks
        for version in [(None, "c1"), ("s", "c2")]
    ]
    assert collect_multiset(warehouse.read(enrollments.MATCHED_MARKS)) == dict.fromkeys(
        expected, 1
    )


def test_matching_uses_no_state_store_and_recovers_from_failure(feeder, warehouse):
    queries = []

    def start_query(*inputs):
        queries.append(enrollments.match_marks(*inputs))
        return queries[-1]

    feed = feeder(start_query, marks.MARK_SCHEMA, enrollments.ENROLLMENT_SCHEMA)
    early_marks = [(f"a{i}", "e", 1, None, 1) for i in range(9)]
    late_marks = [("a0", "e", None, 1, 1)]
    feed(early_marks, [])
    with dying_after(enrollments, "append_files"):
        feed(early_marks + late_marks, [("e", "s", "c")])
    feed()
    assert collect_multiset(warehouse.read(enrollments.MATCHED_MARKS)) == {
        (*mark, "s", "c"): 1 for mark in early_marks + late_marks
    }
    assert not queries[-1].lastProgress.stateOperators


def test_matching_distributes_undeclared_hot_key_across_tasks(feeder, warehouse):
    feed = feeder(
        enrollments.match_marks, marks.MARK_SCHEMA, enrollments.ENROLLMENT_SCHEMA
    )
    feed([(f"a{i}", "guest", 1, 1, 1) for i in range(3_000)], [("guest", None, "c")])
    rows_per_task = collect_multiset(
        warehouse.read(enrollments.MATCHED_MARKS).select("_metadata.file_name")
    )
    assert rows_per_task.total() == 3_000 and max(rows_per_task.values()) < 1_650


def test_duplicate_rows_reach_state_once_per_task(spark, feeder):
    feed = feeder(marks.feed_ods, marks.MARK_SCHEMA)
    with shuffle_sizes(spark) as shuffle_row_counts:
        feed([("a", "e", 1, 1, 1)] * 50_000)
    assert 0 < sum(shuffle_row_counts) < 5


def test_map_side_deduplication_reduces_rows_before_shuffle(spark):
    df = spark.range(0, 50_000, 1, 1).selectExpr(
        "if(id % 1000 = 0, id, NULL) AS key", "'same' AS value"
    )
    deduplicated_rows = collect_multiset(deduplicate_map_side(df))
    assert (
        set(deduplicated_rows) == set(collect_multiset(df))
        and deduplicated_rows.total() < 60
    )


def test_older_snapshot_never_replaces_a_newer_row(feeder, warehouse):
    feed = feeder(enrollments.upsert_enrollments, enrollments.SNAPSHOT_SCHEMA)
    feed(
        [
            ("kept", "s", "c", timestamp_at_minute(1)),
            ("left", None, "c9", timestamp_at_minute(1)),
            ("left", "s", "c1", timestamp_at_minute(1)),
        ]
    )
    feed(
        [
            ("kept", None, None, timestamp_at_minute(2)),
            ("left", "z", "z", timestamp_at_minute(0)),
        ]
    )
    assert sorted(collect_rows(enrollments.read_current_enrollments(warehouse))) == [
        ("kept", None, None, timestamp_at_minute(1), timestamp_at_minute(2), True),
        ("left", "s", "c1", timestamp_at_minute(0), timestamp_at_minute(1), False),
    ]


def test_folder_is_ready_when_all_latest_files_are_unprocessed(
    feeder, table, warehouse
):
    processed_files_df = table("processed_files", [("/a/courses_2.csv",)] * 2)
    feed = feeder(
        lambda stream, sink: arrivals.watch_folders(stream, processed_files_df, sink),
        arrivals.LISTING_SCHEMA,
    )
    status_table = arrivals.folder_status(warehouse)
    feed(
        [
            (f"/a/{entity}_2.csv", timestamp_at_minute(2), 9)
            for entity in ("students", "courses", "enrollments")
        ]
    )
    feed(
        [
            ("/a/courses_1.csv", timestamp_at_minute(1), 9),
            ("/a/attendance_0.csv", timestamp_at_minute(5), 0),
        ]
    )
    assert collect_rows(status_table.read()) == [
        ("/a", 4, timestamp_at_minute(2), "courses,attendance", False)
    ]
    feed(
        [
            ("/a/courses_3.csv", timestamp_at_minute(2), 9),
            ("/a/attendance_1.csv", timestamp_at_minute(3), 9),
        ]
    )
    assert collect_rows(status_table.read()) == [
        ("/a", 6, timestamp_at_minute(3), "", True)
    ]


def test_late_file_merges_two_sessions(feeder, warehouse):
    feed = feeder(arrivals.track_sessions, arrivals.LISTING_SCHEMA)
    sessions_table = arrivals.upload_sessions(warehouse)
    other_folder_files = [
        ("/b/students_1.csv", timestamp_at_minute(0), 1),
        ("/b/students_2.csv", timestamp_at_minute(30.001), 1),
    ]
    feed(
        [
            ("/a/students_1.csv", timestamp_at_minute(0), 1),
            ("/a/courses_1.csv", timestamp_at_minute(0), 2),
            ("/a/attendance_1.csv", timestamp_at_minute(60), 4),
            *other_folder_files,
        ]
    )
    assert sessions_table.read().count() == 4
    with dying_after(KeyedTable, "merge"):
        feed([("/a/enrollments_1.csv", timestamp_at_minute(30), 8)])
    feed()
    assert sorted(collect_rows(sessions_table.read())) == [
        ("/a", timestamp_at_minute(0), timestamp_at_minute(60), 4, 15, True),
        *(
            ("/b", timestamp, timestamp, 1, 1, False)
            for _, timestamp, _ in other_folder_files
        ),
    ]


def test_merge_batch_rejects_table_ahead_of_checkpoint(spark, warehouse):
    table = warehouse.keyed("ids", ["id"])
    merge_batch(table, spark.range(1), 5)
    with pytest.raises(RuntimeError, match="ahead of the stream's checkpoint"):
        merge_batch(table, spark.range(1), 0)


def test_watcher_loads_each_batch_once_and_continues_after_invalid_batch(
    spark, tmp_path
):
    drop_folder = DropFolder(tmp_path)
    watcher = load_on_arrival(spark, *drop_folder.paths, "100 milliseconds")
    incomplete_batch = {"students": BATCH["students"]}
    invalid_batch = {**BATCH, "courses": "course_id\n"}
    try:
        for files in (incomplete_batch, invalid_batch, {"courses": BATCH["courses"]}):
            assert drop_folder.exported() == []
            drop_folder.deliver(**files)
            # The first call may return after a folder scan that started before the files were delivered.
            watcher.processAllAvailable()
            watcher.processAllAvailable()
    finally:
        watcher.stop()
    for files in ({}, RENAMED_BATCH):
        drop_folder.deliver(**files)
        load_on_arrival(spark, *drop_folder.paths).awaitTermination()
    assert drop_folder.exported() == [["1,2,Botany,50.0"], ["1,2,Optics,50.0"]]

"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "students": "student_id string, student_name string",
    "courses": "course_id string, course_name string",
    "enrollments": "enrollment_id string, student_id string, course_id string",
    "attendance": "attendance_id string, enrollment_id string, semester_id bigint, week_id bigint, is_present bigint",
    "enrollment_snapshots": "enrollment_id string, student_id string, course_id string, snapshot_at timestamp",
    "drop_files": "path string, modified_at timestamp, size_bytes bigint",
    "drop_records": "path string, record_no bigint, record_text string",
    "processed_files": "filename string",
}


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def to_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a table name or a DDL string."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(SCHEMAS.get(schema.removeprefix("prior_"), schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(schema, rows))


def write_tables(folder: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write each input table to a Parquet file and return the folder path."""
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_multiset(result: DataFrame | pa.Table) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(collect_rows(result))


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each Spark stage in the ``with`` block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stage_metrics = []
    sc.addJobTag(tag)
    try:
        yield stage_metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    job_ids = list(jvm_sc.statusTracker().getJobIdsForTag(tag))
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # At the stage retention limit, Spark evicts skipped stages first. They did no work, so they can be omitted.
    retained_ids = [
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)
    ]
    assert len(stage_ids) - len(retained_ids) <= sum(
        jvm_sc.statusStore().job(job_id).numSkippedStages() for job_id in job_ids
    )
    stage_metrics += [
        jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in retained_ids
    ]


@contextmanager
def shuffle_sizes(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the shuffle write record count of each stage in the block."""
    record_counts = []
    with stages_run(spark) as stages:
        yield record_counts
    record_counts += [stage.shuffleWriteRecords() for stage in stages]


def parse_records_reference(text: str) -> list[tuple]:
    """Parse CSV text character by character into (record number, first line number, text, is malformed) tuples."""
    rows, start, state, is_malformed = [], 0, "field start", False
    for end, character in enumerate(text):
        if state == "quoted":
            state = "closed" if character == '"' else state
        elif character == '"' and state != "bare":
            state = "quoted"
        else:
            is_malformed |= state == "closed" and character not in ",\n"
            state = "field start" if character in ",\n" else "bare"
        if character == "\n" and (state != "quoted" or end == len(text) - 1):
            is_malformed |= state == "quoted"
            parts = text[start:end].split("\n") if is_malformed else [text[start:end]]
            rows += [
                (line_no, part, is_malformed)
                for line_no, part in enumerate(parts, text.count("\n", 0, start) + 1)
            ]
            start, is_malformed = end + 1, False
    return [(record_no, *row) for record_no, row in enumerate(rows, 1)]


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(result: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats except ``attendance_pct`` use a tolerance."""
    actual = result.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    ), actual.schema
    approx_columns = [
        f.name
        for f in actual.schema
        if pa.types.is_floating(f.type) and f.name != "attendance_pct"
    ]
    actual_rows = collect_multiset(actual.drop_columns(approx_columns))
    expected_rows = collect_multiset(expected.drop_columns(approx_columns))
    differences = {
        "unexpected": list(actual_rows - expected_rows)[:5],
        "missing": list(expected_rows - actual_rows)[:5],
    }
    assert differences == {"unexpected": [], "missing": []}, differences
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=approx_columns.__contains__)
    ]
    for name in approx_columns:
        for left, right in zip(
            actual.sort_by(sort_keys)[name].to_pylist(),
            expected.sort_by(sort_keys)[name].to_pylist(),
        ):
            assert left == right or math.isclose(left, right, abs_tol=1e-10), (
                name,
                left,
                right,
            )

"""Tests for reading and writing CSV files. All malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.drops.checks import quarantine_invalid_records
from rollbook.plans.ingest import find_encoding_errors, ingest_drop_folders
from rollbook.session import settings_applied
from rollbook.sinks.warehouse import Warehouse
from rollbook.sources.csv_files import (
    UnreadableCsv,
    column_names,
    read_csv,
    read_records,
)
from rollbook.sources.listing import list_files
from tests.support import (
    collect_multiset,
    parse_records_reference,
    collect_rows,
    shuffle_sizes,
    stages_run,
)

REPORT_SCHEMA = (
    "semester_id long, week_id long, course_name string, attendance_pct double"
)
TINY_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "24",
    "spark.sql.files.openCostInBytes": "0",
}


@pytest.fixture
def read(spark, tmp_path):
    def write_and_read_csv(content: str, name: str = "file.csv"):
        (tmp_path / name).write_bytes(content.encode())
        return read_csv(spark, str(tmp_path / name))

    return write_and_read_csv


def as_record(fields: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


quoted_records = st.lists(st.text('aé,"\n\r', max_size=12), min_size=1, max_size=3).map(
    as_record
)
any_records = st.one_of(
    quoted_records,
    st.sampled_from(["", '5" tall,x', 'a"b"c"', '"a"b,"c"', '"\n' * 2 + "x"][:-1]),
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(any_records, min_size=8, max_size=20), min_size=3, max_size=3))
def test_record_parsing_is_independent_of_split_boundaries(
    spark, tmp_path_factory, files
):
    folder = tmp_path_factory.mktemp("files")
    expected = []
    for file_index, (records, line_ending) in enumerate(
        zip(files, ["\n", "\r\n", "\n"])
    ):
        path = folder / f"file {file_index} +%20.csv"
        path.write_bytes("".join(record + line_ending for record in records).encode())
        expected += [
            (f"file:{path}", record_no, record)
            for record_no, record in enumerate(records, 1)
        ]
    with settings_applied(spark, TINY_SPLIT_SETTINGS):
        assert (
            sorted(
                collect_rows(
                    read_records(spark, str(folder)).drop("first_line", "broken")
                )
            )
            == expected
        )
    assert {row.path for row in list_files(spark, str(folder)).collect()} == {
        path for path, _, _ in expected
    }


def test_multiline_field_and_header_can_span_splits_and_chunks(
    spark, read, monkeypatch
):
    monkeypatch.setattr("rollbook.sources.csv_lines._LINES_PER_PIECE", 2)
    multiline_field = 'line, ""of"" text\n' * 12 + "no quotes here\n" * 6
    with settings_applied(spark, TINY_SPLIT_SETTINGS):
        result = read(
            "\n" * 30 + f'student_id,"two\nlines"\ns1,"{multiline_field}"\ns2,x'
        )
    assert result.columns == ["student_id", "two\nlines"]
    assert sorted(collect_rows(result)) == [
        ("s1", multiline_field.replace('""', '"')),
        ("s2", "x"),
    ]


@pytest.mark.parametrize("lines_per_piece", [2, 1000])
def test_ingest_matches_reference_parser(spark, tmp_path, monkeypatch, lines_per_piece):
    monkeypatch.setattr("rollbook.sources.csv_lines._LINES_PER_PIECE", lines_per_piece)
    rng, expected = random.Random(0), []
    for file_index, folder in enumerate(
        ["site", "_north", ".hidden/_deep", "year=2026/_x"] * 10
    ):
        text = (
            "\ufeff" * (file_index == 0)
            + "a"
            + "".join(rng.choices('"""",,,\n\n\n\né\r', k=40))
            + "\n"
        )
        path = tmp_path / "landing" / folder / f"courses_{file_index}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
        expected += [
            (f"file:{path}", *record) for record in parse_records_reference(text)
        ]
    (tmp_path / "landing/site/notes.csv").write_text("no snapshot\n")
    (tmp_path / "landing/site/notes 10:30.txt").write_text("no snapshot either\n")
    ingested_df = ingest_drop_folders(
        str(tmp_path / "landing"), Warehouse(spark, str(tmp_path / "warehouse"))
    )
    assert sorted(collect_rows(ingested_df)) == sorted(expected)


@pytest.mark.parametrize("last_line", ["s9,Last", 's9,"Last, Quoted"'])
def test_lines_after_unterminated_quote_are_quarantined_individually(
    spark, tmp_path, last_line
):
    invalid_lines = ['s2,"Cut', *(f"t{i},Name" for i in range(999)), last_line]
    (tmp_path / "students_1.csv").write_text(
        "\n".join(["student_id,student_name", "s1,Ann", *invalid_lines])
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    rejected_df = quarantine_invalid_records(
        read_records(spark, str(tmp_path / "students_1.csv")), warehouse
    )
    assert sorted(collect_rows(rejected_df.select("record_no", "record_text"))) == list(
        enumerate(invalid_lines, 3)
    )
    assert collect_rows(
        warehouse.read("accepted_records").select("record_no", "record_text")
    ) == [(2, "s1,Ann")]


def test_single_multiline_field_does_not_shuffle_entire_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("rollbook.sources.csv_lines._LINES_PER_PIECE", 500)
    (tmp_path / "file.csv").write_text(
        "1,a\n" * 25_100 + '2,"b\nc"\n' + "3,d\n" * 25_000
    )
    with shuffle_sizes(spark) as shuffle_counts:
        rows = collect_rows(
            read_records(spark, str(tmp_path)).select("record_no", "first_line")
        )
    assert (
        max(rows) == (50_101, 50_102)
        and len({record_no for record_no, _ in rows}) == 50_101
    )
    assert 0 < sum(shuffle_counts) < 2_500


def test_early_multiline_field_skips_line_by_line_parsing(spark, read):
    single_line_records = "1,a\n" * 10_000
    multiline_record = '2,"b\nc"\n'
    output_counts = []
    for name, records in (
        ("early.csv", multiline_record + single_line_records),
        ("late.csv", single_line_records + multiline_record),
    ):
        with stages_run(spark) as stages:
            assert collect_multiset(read("n,note\n" + records, name)) == {
                (1, "a"): 10_000,
                (2, "b\nc"): 1,
            }
        output_counts.append(sum(stage.outputRecords() for stage in stages))
    assert output_counts[0] <= output_counts[1] - 10_000


def test_rejects_non_utf8_file(spark, read, tmp_path):
    (tmp_path / "courses_1.csv").write_bytes(
        "course_id,course_name\r\nc1,Café\r\nc2,Art\r\n".encode("latin-1")
    )
    with pytest.raises(UnreadableCsv, match="UTF-8"):
        read_csv(spark, str(tmp_path / "courses_1.csv"))
    assert collect_rows(read("course_name\nCaf\ufffd\n", "courses_2.csv")) == [
        ("Caf\ufffd",)
    ]
    assert collect_rows(find_encoding_errors(spark, str(tmp_path))) == [
        (f"file:{tmp_path}/courses_1.csv", 1)
    ]


def test_non_recursive_listing_skips_subfolders(spark, tmp_path):
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive/courses_0.csv").write_text("old")
    (tmp_path / "notes 10:30.txt").write_text(
        "a name that Hadoop's patterns cannot pass"
    )
    assert collect_rows(list_files(spark, str(tmp_path))) == []
    (tmp_path / "courses_1.csv").write_text("new")
    assert [
        Path(file).name for file in list_files(spark, str(tmp_path)).inputFiles()
    ] == ["courses_1.csv"]


def test_schema_inference_uses_all_values_and_keeps_ids_as_strings(read):
    result = read(
        '﻿student_id,n,x,flag,word,void\r\n007,+1,1,True,1,NA\r\n\r\n7,"null",2.5,false,one\r\n'
    )
    assert [dtype for _, dtype in result.dtypes] == [
        "string",
        "bigint",
        "double",
        "boolean",
        "string",
        "double",
    ]
    assert sorted(collect_rows(result)) == [
        ("007", 1, 1.0, True, "1", None),
        ("7", None, 2.5, False, "one", None),
    ]


def test_record_matching_header_is_read_as_data(read):
    assert collect_rows(read("a,b\na,b\n", name="odd [1] {x}*.csv")) == [("a", "b")]


@pytest.mark.parametrize(
    "content",
    ["\n\n", '"a,b\n1,2\n', "a,b\n1,2,\n", 'a,b\n"1"x,2\n', 'a,b\n1,"cut\n2,3\n4,5\n'],
)
def test_rejects_malformed_files(read, content):
    with pytest.raises(UnreadableCsv):
        read(content)


def test_duplicate_column_names_are_disambiguated():
    header = ["STUDENT_ID", "student_id", "student_id", "", "a", "A", "A_6"]
    assert column_names(header) == [
        "STUDENT_ID_1",
        "student_id",
        "student_id_3",
        "column_4",
        "a",
        "A_6",
        "A_6_7",
    ]


@pytest.fixture(params=["copying", "concatenating"])
def file_system(request, spark):
    """Run a test on the default file system and on RawLocalFileSystem, which supports native concat like HDFS."""
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    raw_fs_settings = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    for name, value in (
        raw_fs_settings.items() if request.param == "concatenating" else ()
    ):
        hadoop_conf.set(name, value)
    yield
    for name in raw_fs_settings:
        hadoop_conf.unset(name)

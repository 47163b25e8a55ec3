"""Test executor-side file listing and reading against Spark's built-in readers."""

from __future__ import annotations

from itertools import product

import pytest

from rollbook.session import settings_applied
from rollbook.sources.csv_files import read_lines_recursive, read_records
from rollbook.sources.csv_lines import RecordAssembler, uri_to_listing_path, read_lines
from rollbook.sources.listing import list_files
from tests.support import (
    collect_multiset,
    parse_records_reference,
    collect_rows,
    shuffle_sizes,
)

# Synthetic test data; one file is deliberately invalid UTF-8.
FILES = {
    "a/students_1.csv": b"\xef\xbb\xbfid,name\r\n1,a line that is longer than several splits\n\n\n2,x",
    "a/courses_1.csv": b"id\ncaf\xe9\n123456\n1234567\n",
    "_b/deep/50% a+b/courses_2.csv": b"\n",
    "c=1/only_a_mark.csv": b"\xef\xbb\xbf",
    "c=1/empty.csv": b"",
}


@pytest.fixture
def zone(tmp_path):
    for name, content in {
        **FILES,
        "a/_hidden.csv": b"x\n",
        "a/.hidden.csv": b"x\n",
        "a/notes.txt": b"x\n",
    }.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    return tmp_path


def collect_ordered_lines(lines_df) -> list[tuple]:
    ordered_df = lines_df.select("*", uri_to_listing_path()).orderBy(
        "path", "split", "line_no"
    )
    return collect_rows(ordered_df.selectExpr("path", "file_bytes", "binary(line)"))


@pytest.mark.parametrize("split_bytes", ["7", "1m"])
def test_read_lines_recursive_matches_spark_text_reader(spark, zone, split_bytes):
    expected = collect_ordered_lines(
        read_lines(spark, [str(zone / name) for name in FILES])
    )
    with settings_applied(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert collect_ordered_lines(read_lines_recursive(spark, str(zone))) == expected


def test_csv_files_are_not_in_driver_file_index(spark, zone):
    listing = list_files(spark, str(zone / "a"), recursive=True)
    assert collect_multiset(listing) == collect_multiset(
        list_files(spark, str(zone / "a"))
    )
    input_files = (
        read_lines_recursive(spark, str(zone)).inputFiles() + listing.inputFiles()
    )
    assert not [path for path in input_files if path.endswith(".csv")]


def test_lines_of_small_files_are_not_shuffled(spark, tmp_path):
    text = "id,name\n" + '1,"two\nlines"\n' * 500 + '2,"cut off\n3,x\n'
    (tmp_path / "courses_1.csv").write_text(text)
    with shuffle_sizes(spark) as shuffle_counts:
        assert sorted(
            collect_rows(read_records(spark, str(tmp_path)).drop("path"))
        ) == parse_records_reference(text)
    assert sum(shuffle_counts) < 100


@pytest.mark.parametrize("verbatim", [False, True])
def test_whole_file_and_split_reads_return_same_records(spark, zone, verbatim):
    # Synthetic test data: all length-3 sequences of these bytes, most deliberately malformed CSV or invalid UTF-8.
    for index, content in enumerate(product(b'",\n\r\xe9', repeat=3)):
        (zone / f"bare_{index}.csv").write_bytes(bytes(content))
        (zone / f"quoted_{index}.csv").write_bytes(
            b'\xef\xbb\xbf"' + bytes(content) + b'"\r\nx\n'
        )
    columns = "path", "record_no", "first_line", "binary(record_text)", "broken"
    expected = collect_multiset(
        RecordAssembler(read_lines_recursive(spark, str(zone)), verbatim)
        .numbered_records()
        .selectExpr(*columns)
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("rollbook.sources.mounted_files._SPLIT_BYTES", 32)
        assert (
            collect_multiset(
                read_records(spark, str(zone), verbatim).selectExpr(*columns)
            )
            == expected
        )

"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from rollbook.cli import EXIT_REJECTED, main
from tests.drop_folder import BATCH, RENAMED_BATCH, DropFolder


def build_output_args(site: DropFolder) -> list[str]:
    return [
        "--warehouse",
        site.warehouse,
        "--exports",
        site.exports,
        "--ledger",
        site.ledger,
    ]


def test_load_reports_status_via_exit_code_and_stdout(tmp_path, capsys):
    site = DropFolder(tmp_path)
    command = [
        "load",
        "--drop-folder",
        str(site.folder),
        *build_output_args(site),
        "--run-time",
        "2030-01-02T03:04:05",
    ]
    assert main(command) == EXIT_REJECTED
    site.deliver(**BATCH)
    assert [main(command), main(command)] == [0, 0]
    assert (
        capsys.readouterr().out
        == f"{site.exports}/report_weekly_attendance_20300102_030405.csv\nskipped\n"
    )


def test_backfill_exports_all_batches_without_marking_latest_as_loaded(tmp_path):
    site = DropFolder(tmp_path, "landing/north")
    site.deliver(**BATCH)
    site.deliver(**RENAMED_BATCH)
    assert (
        main(
            [
                "backfill",
                "--landing-zone",
                str(tmp_path / "landing"),
                *build_output_args(site),
            ]
        )
        == 0
    )
    assert site.exported() == [
        [
            f"file:{site.folder},1,1,2,Botany,50.0",
            f"file:{site.folder},2,1,2,Optics,50.0",
        ]
    ]
    assert (
        main(
            [
                "load-sites",
                "--landing-zone",
                str(tmp_path / "landing"),
                *build_output_args(site),
            ]
        )
        == 0
    )
    assert site.exported()[1:] == [[f"file:{site.folder},1,2,Optics,50.0"]]


def test_query_writes_its_result(spark, awkward_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "distinct_rows",
                "--data-dir",
                awkward_dir,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 4


def test_help_lists_the_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "weekly_attendance: Store and return the report" in capsys.readouterr().out

"""Tests for persisted state: keyed tables, the ledger, the warehouse, scratch storage and databases."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from rollbook.session import run_concurrently
from rollbook.sinks.keyed_table import KeyedTable
from rollbook.sinks.warehouse import Warehouse
from rollbook.sources import scratch
from rollbook.sources.storage import Storage
from tests.support import collect_multiset, collect_rows

KEY_VALUE_SCHEMA = "key string, value long"


def test_keyed_table_applies_upserts_and_deletes_across_compactions(
    spark, table, tmp_path
):
    keyed_table, expected = (
        KeyedTable(spark, str(tmp_path), ["key"], compact_every=2),
        {},
    )
    change_batches = [
        {"a": 1, "b": 1, None: 1},
        {"a": None, None: 2},
        {},
        {"a": 3, "c": None},
        {"b": None},
        {"b": 4},
    ]
    for version, changes in enumerate(change_batches):
        assert keyed_table.merge(
            table(KEY_VALUE_SCHEMA, changes.items()),
            version,
            delete_when=F.col("value").isNull(),
        )
        expected = {
            key: value for key, value in {**expected, **changes}.items() if value
        }
        assert collect_multiset(keyed_table.read()) == dict.fromkeys(
            expected.items(), 1
        )
    active_folders = {
        str(Path(file.removeprefix("file://")).parent)
        for file in keyed_table.read().inputFiles()
    }
    assert len(active_folders) == 2
    assert (
        set(keyed_table.obsolete_folders())
        == {str(path) for path in tmp_path.glob("0*")} - active_folders
    )


def test_merge_lists_bounded_number_of_markers_after_many_commits(
    spark, table, tmp_path, monkeypatch
):
    for version in range(10_000):
        folder = tmp_path / (
            f"_commits_{version // 16}" if version >= 16 else "_commits"
        )
        folder.mkdir(exist_ok=True)
        (folder / f"{version:019d}.{'changes' if version % 16 else 'whole'}").touch()
    (tmp_path / "_commits_625").mkdir()
    listed_names = []
    original_names_in = Storage.names_in
    monkeypatch.setattr(
        Storage,
        "names_in",
        lambda *args: listed_names.extend(names := original_names_in(*args)) or names,
    )
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=20)
    assert [
        keyed_table.merge(table(KEY_VALUE_SCHEMA, [("a", 1)]), version)
        for version in (9_999, 10_000)
    ] == [False, True]
    assert keyed_table.next_version() == 10_001 and len(listed_names) < 100


def test_merge_is_atomic_and_idempotent(spark, table, tmp_path, monkeypatch):
    def raise_storage_error(*_):
        raise OSError("storage is down")

    keyed_table = KeyedTable(spark, str(tmp_path), ["key"])
    keyed_table.merge(table(KEY_VALUE_SCHEMA, [("a", 1)]), 0)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is down"
    ):
        patch.setattr(Storage, "create_marker", raise_storage_error)
        keyed_table.merge(table(KEY_VALUE_SCHEMA, [("a", 2), ("b", 2)]), 1)
    assert collect_rows(keyed_table.read()) == [("a", 1)]
    assert [
        keyed_table.merge(table(KEY_VALUE_SCHEMA, [("a", value)]), 1)
        for value in (3, 4)
    ] == [True, False]
    assert collect_rows(keyed_table.read()) == [("a", 3)]


def test_warehouse_preserves_existing_tables_and_rejects_path_traversal(
    spark, table, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace("pairs", table(KEY_VALUE_SCHEMA, [("a", 1)]))
    warehouse.create_if_absent("pairs", {"other": "string"})
    assert collect_rows(warehouse.read("pairs")) == [("a", 1)]
    for name in ("", "..", "a/b"):
        with pytest.raises(ValueError, match="not a table name"):
            warehouse.replace(name, table(KEY_VALUE_SCHEMA, []))


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    def create_scratch_files(_=None) -> list[Path]:
        return [
            Path(file.removeprefix("file://"))
            for file in scratch.materialize(spark.range(3)).inputFiles()
        ]

    unscoped_files = create_scratch_files()
    with scratch.scratch_scope(spark):
        scoped_files = [
            *create_scratch_files(),
            *run_concurrently(spark, create_scratch_files, [None])[0],
        ]
        assert all(file.exists() for file in scoped_files)
    assert all(file.exists() for file in unscoped_files) and not any(
        file.exists() for file in scoped_files
    )
    assert all(
        file.is_relative_to(scratch.get_shared_root(spark).removeprefix("file:"))
        for file in scoped_files + unscoped_files
    )


def test_only_materialized_dataframes_can_be_released(spark, tmp_path):
    with pytest.raises(ValueError, match="not made by this run"):
        Storage(spark, str(tmp_path)).remove_own(str(tmp_path))
    materialized_df = scratch.materialize(spark.range(3))
    files = [
        Path(file.removeprefix("file://")) for file in materialized_df.inputFiles()
    ]
    with pytest.raises(KeyError):
        scratch.release(spark.read.parquet(str(files[0].parent)))
    assert all(file.exists() for file in files)
    scratch.release(materialized_df)
    assert not any(file.exists() for file in files)


def make_mock_session(master: str, checkpoint_dir: str | None = None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_local_session_defaults_to_temporary_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_mock_session("local[2]")
    scratch.get_shared_root(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        str(next(tmp_path.iterdir()))
    )

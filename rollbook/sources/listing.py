"""Folder listings as DataFrames of ``path``, ``modified_at`` and ``size_bytes``."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.file_names import extract_folder
from rollbook.session import run_concurrently, settings_applied
from rollbook.sources.mounted_files import walk_files
from rollbook.sources.storage import Storage, escape_glob

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
# Always use recursive lookup so that Spark does not infer partitions from subfolders like "year=2026".
_OPTIONS = {"pathGlobFilter": "*.csv", "recursiveFileLookup": "true"}
# Matches names that are hidden or do not end in ".csv"; only these need a directory check.
_NON_CSV_OR_HIDDEN_GLOB = "{[_.]*,?,??,???,*[!.]???,*[!c]??,*[!s]?,*[!v]}"
_settings_lock = Lock()


def list_files(
    spark: SparkSession, folder: str, *, recursive: bool = False
) -> DataFrame:
    """List the non-empty CSV files in a folder. If ``recursive``, include all subfolders, even hidden ones."""
    storage = Storage(spark, folder)
    if (
        recursive
        and (mounted_path := storage.mounted_path(folder))
        and storage.is_folder(folder)
    ):
        return walk_files(spark, mounted_path).drop("location")
    if recursive:
        paths = expand_hidden_folders(spark, folder)
    else:
        paths = [f"{folder}/{name}" for name in storage.names_in(folder, "*.csv")]
    with listing_in_few_tasks(spark):
        files = spark.read.load(
            [escape_glob(path) for path in paths],
            "binaryFile",
            _FILE_SCHEMA,
            **_OPTIONS,
        )
    return _to_listing(files, folder, recursive)


def expand_hidden_folders(spark: SparkSession, path: str) -> list[str]:
    """Return ``path`` and the hidden folders (_* or .*) under it, which Spark skips unless passed explicitly."""
    storage = Storage(spark, path)

    def list_subfolders(folder: str) -> list[str]:
        entries = (
            f"{folder}/{name}"
            for name in storage.names_in(folder, _NON_CSV_OR_HIDDEN_GLOB)
        )
        return list(filter(storage.is_folder, entries))

    roots = [path]
    level = [path] if storage.is_folder(path) else []
    while level:
        level = list(
            chain.from_iterable(run_concurrently(spark, list_subfolders, level))
        )
        roots += filter(_is_hidden, level)
    return roots


@contextmanager
def listing_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Limit file listing parallelism so that Spark does not launch one task per explicit input path."""
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    with _settings_lock, settings_applied(spark, settings):
        yield


def watch_files(
    spark: SparkSession, folder: str, *, recursive: bool = False
) -> DataFrame:
    """Stream the rows of `list_files`, emitting each file once regardless of age. Hidden folders are skipped."""
    files = spark.readStream.load(
        escape_glob(folder), "binaryFile", _FILE_SCHEMA, maxFileAge="36500d", **_OPTIONS
    )
    return _to_listing(files, folder, recursive)


def _is_hidden(path: str) -> bool:
    return path.rpartition("/")[2].startswith(("_", "."))


def _to_listing(files: DataFrame, folder: str, recursive: bool) -> DataFrame:
    if not recursive:
        files = files.filter(
            extract_folder()
            == Storage(files.sparkSession, folder).qualified(folder).rstrip("/")
        )
    # Prune the content column so that no file is opened.
    return files.select(
        "path",
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
    )

"""Executor-side listing and reading of CSV files on a shared mount.

Spark's readers keep an entry for every file and folder in driver memory, which does not scale to the drop
folders of many sites. Here the listing is a regular DataFrame, and the driver only collects aggregates.
Functions that run in tasks are nested so that executors do not need this package installed.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.frames import union_all
from rollbook.session import get_setting_bytes
from rollbook.sources.scratch import materialize_with_metrics

_ENTRY_SCHEMA = "location binary, is_folder boolean, modified_ms long, size_bytes long"
_ENTRIES_PER_BATCH = 10_000
_FOLDERS_PER_TASK = 2_000
# Approximate amount of text that a task buffers at a time.
_SPLIT_BYTES = 4 << 20
_TASK_BYTES = 64 << 20
# Estimated cost of opening a file, in bytes of text that could be processed in the same time.
_FILE_OPEN_COST_BYTES = 1 << 10


def walk_files(spark: SparkSession, mounted_folder: str) -> DataFrame:
    """Recursively list non-empty CSV files with ``path``, ``modified_at``, ``size_bytes`` and mounted ``location``.

    Runs one job per directory level. Like Spark's readers, it skips files named _* or .*.
    """

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def scan_folder(folder: bytes) -> Iterator[tuple]:
            with os.scandir(folder) as entries:
                for entry in entries:
                    if entry.is_dir():
                        yield entry.path, True, 0, 0
                    elif (
                        entry.name.endswith(b".csv")
                        and not entry.name.startswith((b"_", b"."))
                        and entry.is_file()
                    ):
                        file_stat = entry.stat()
                        yield entry.path, False, file_stat.st_mtime_ns // 1_000_000, file_stat.st_size

        rows = (
            row
            for batch in batches
            for folder in batch["location"].to_pylist()
            for row in scan_folder(folder)
        )
        while batch_rows := list(islice(rows, _ENTRIES_PER_BATCH)):
            yield pa.record_batch(
                [*map(pa.array, zip(*batch_rows))],
                ["location", "is_folder", "modified_ms", "size_bytes"],
            )

    level = spark.range(1, numPartitions=1).select(
        F.lit(mounted_folder).cast("binary").alias("location")
    )
    file_dfs, folder_count = [], 1
    while folder_count:
        listing = level.mapInArrow(list_folders, _ENTRY_SCHEMA)
        listing, metrics = materialize_with_metrics(
            listing, folders=F.count_if("is_folder")
        )
        file_dfs.append(listing.filter(F.col("size_bytes") > 0))
        folder_count = metrics["folders"]
        task_count = _get_task_count(
            spark, folder_count, folder_count // _FOLDERS_PER_TASK
        )
        level = (
            listing.filter("is_folder")
            .select("location")
            .repartition(task_count, "location")
        )
    return union_all(file_dfs).select(
        F.concat(F.lit("file:"), F.col("location").cast("string")).alias("path"),
        F.timestamp_millis("modified_ms").alias("modified_at"),
        "size_bytes",
        "location",
    )


def get_split_size(spark: SparkSession) -> int:
    """Return the split size in bytes. A file of at most this size is read entirely by one task."""
    return min(
        _SPLIT_BYTES, get_setting_bytes(spark, "spark.sql.files.maxPartitionBytes")
    )


def read_file_lines(files: DataFrame) -> DataFrame:
    """Read the files listed by `walk_files` into the same format as `read_lines`."""
    lines = read_file_splits(files).withColumn("line", F.explode("lines"))
    return lines.select(
        "uri",
        "file_bytes",
        "split",
        F.monotonically_increasing_id().alias("line_no"),
        "line",
    )


def read_file_splits(files: DataFrame) -> DataFrame:
    """Read the files listed by `walk_files` as one row per split.

    Each row has ``uri``, ``file_bytes``, the ``split`` offset and the ``lines`` that start in the split.
    """
    spark = files.sparkSession
    split_bytes = get_split_size(spark)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read_split_text(location: bytes, start: int, file_size: int) -> bytes:
            with open(location, "rb") as file:
                if start:
                    file.seek(start - 1)
                    file.readline(split_bytes + 1)
                text = file.read(
                    max(0, min(start + split_bytes, file_size) - file.tell())
                )
                if text and not text.endswith(b"\n"):
                    text += file.readline()
            return text if start else text.removeprefix(codecs.BOM_UTF8)

        for batch in batches:
            lines, buffered_bytes = [], 0
            for end, split in enumerate(batch.to_pylist(), 1):
                text = read_split_text(
                    split["location"], split["split"], split["size_bytes"]
                )
                lines.append(text.removesuffix(b"\n").split(b"\n") if text else [])
                buffered_bytes += len(text)
                if buffered_bytes >= split_bytes or end == len(batch):
                    yield batch[end - len(lines) : end].append_column(
                        "lines", pa.array(lines, pa.list_(pa.binary()))
                    )
                    lines, buffered_bytes = [], 0

    file_count, total_bytes = files.agg(
        F.count("*"), F.zeroifnull(F.sum("size_bytes"))
    ).first()
    task_count = _get_task_count(
        spark,
        file_count + total_bytes // split_bytes,
        (total_bytes + file_count * _FILE_OPEN_COST_BYTES) // _TASK_BYTES,
    )
    split_offsets = F.explode(
        F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(split_bytes))
    ).alias("split")
    splits = files.select("location", "size_bytes", split_offsets).repartition(
        task_count, "location", "split"
    )
    uri = F.concat(
        F.lit("file:"),
        F.replace(F.col("location").cast("string"), F.lit("%"), F.lit("%25")),
    )
    return splits.mapInArrow(
        read_splits, "location binary, size_bytes long, split long, lines array<binary>"
    ).select(
        uri.alias("uri"),
        F.col("size_bytes").alias("file_bytes"),
        "split",
        F.col("lines").cast("array<string>"),
    )


def _get_task_count(spark: SparkSession, item_count: int, min_tasks: int) -> int:
    """Return a task count of at least ``min_tasks``, using every core if there are enough items."""
    return max(1, min_tasks, min(item_count, spark.sparkContext.defaultParallelism))

"""Helpers for running streaming jobs with exactly-once output across restarts.

Each job's checkpoint is stored in the warehouse next to its table, since neither is usable without the other.
With an ``interval`` such as "1 minute", a job runs until it is stopped. Without one, it processes
all available input and then terminates, which suits scheduled runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rollbook.functions.text import quoted
from rollbook.operators.skew import ROWS_PER_PARTITION
from rollbook.session import settings_applied, get_shuffle_partitions
from rollbook.sinks.keyed_table import KeyedTable
from rollbook.sinks.warehouse import Warehouse
from rollbook.sources.storage import Storage

# Late data is never dropped, so state is never evicted. RocksDB keeps state on disk rather than
# on the heap, and changelog checkpointing uploads only the state that each batch changed.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Stream Parquet files from a folder recursively, splitting any backlog into multiple micro-batches."""
    reader = spark.readStream.schema(schema)
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    ).parquet(folder)


def deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. For use with `for_each_batch`.

    Unlike streaming `distinct`, an aggregation combines duplicates before the shuffle, so they cannot overload
    a single task. It also re-emits a row whenever a duplicate arrives; batch timestamps filter those out.
    """
    batch_time = F.col("batch_time")
    grouped = rows.withColumn("batch_time", F.current_timestamp()).groupBy(
        *rows.columns
    )
    return (
        grouped.agg((F.min(batch_time) == F.max(batch_time)).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def deduplicate_map_side(rows: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch before a shuffle on all columns.

    That shuffle has no map-side combine, so every duplicate of a hot row would otherwise go to one task.
    """

    # Nested functions are pickled by value, so executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def get_checkpoint_folder(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.root}/_checkpoints/{name}"


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query or resume it from its checkpoint. Session state store settings take precedence."""
    spark = warehouse.spark
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option(
        "checkpointLocation", get_checkpoint_folder(warehouse, name)
    ).trigger(**trigger)
    with settings_applied(
        spark,
        {key: spark.conf.get(key, value) for key, value in STATE_SETTINGS.items()},
    ):
        return writer.start()


def for_each_batch(
    updates: DataFrame,
    handler: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch's new or updated rows and its batch ID."""
    return start(
        updates.writeStream.outputMode("update").foreachBatch(handler),
        warehouse,
        name,
        interval,
    )


def append_batch(location: str, rows: DataFrame, batch_id: int) -> None:
    """Append a micro-batch to a Parquet table as a ``batch`` partition. The write is atomic and idempotent."""
    storage = Storage(rows.sparkSession, location)
    partition_path = f"{location}/batch={batch_id}"
    with storage.temporary_folder(location, "_batch") as staging_path:
        # Write replayed batches too, since Spark commits a batch's state only when its rows are consumed.
        rows.write.parquet(f"{staging_path}/rows")
        if not storage.exists(partition_path):
            storage.rename(f"{staging_path}/rows", partition_path)


def append_files(location: str, rows: DataFrame, batch_id: int) -> None:
    """Idempotently append a micro-batch to a Parquet table that has no batch ID column.

    The batch is fully staged before its files are moved in, so a restart moves only the remaining files.
    """
    storage = Storage(rows.sparkSession, location)
    staging_path = f"{location}/_staged/batch={batch_id}"
    if not storage.exists(staging_path):
        append_batch(f"{location}/_staged", rows, batch_id)
    for file_name in storage.names_in(staging_path, "part-*"):
        storage.rename(f"{staging_path}/{file_name}", f"{location}/{file_name}")


def store_distinct_rows(
    location: str, rows: DataFrame, row_count: int, batch_id: int
) -> tuple[DataFrame, DataFrame]:
    """Store each distinct row of a stream once, and return the rows from previous batches and the newly added rows.

    A batch with a small ``row_count`` scans the previous rows but shuffles only the candidate duplicates.
    """
    spark = rows.sparkSession
    columns = [quoted(name) for name in rows.columns]
    storage = Storage(spark, location)
    previous_batch_missing = batch_id > 0 and not storage.exists(
        f"{location}/batch={batch_id - 1}"
    )
    if previous_batch_missing or storage.exists(f"{location}/batch={batch_id + 1}"):
        raise RuntimeError(
            f"{location} does not fit the stream's checkpoint; they must be kept together"
        )
    storage.make_folder(location)
    # Store columns under positional names, since the stream may have its own ``batch`` column.
    field_names = [f"field_{index}" for index in range(len(columns))]
    schema = (
        rows.toDF(*field_names).withColumn("batch", F.lit(batch_id).cast("long")).schema
    )

    def read_batches(predicate: Column) -> DataFrame:
        return (
            spark.read.schema(schema)
            .parquet(location)
            .filter(predicate)
            .select(*field_names)
            .toDF(*rows.columns)
        )

    previous = candidates = read_batches(F.col("batch") < batch_id)
    if row_count <= ROWS_PER_PARTITION:
        hashes = F.broadcast(rows.select(F.xxhash64("*").alias("row_hash")).distinct())
        candidates = previous.join(
            hashes,
            F.xxhash64(*(previous[name] for name in columns)) == hashes["row_hash"],
            "semi",
        )
    else:
        row_count += previous.count()
    flagged = (
        deduplicate_map_side(rows)
        .select("*", F.lit(True))
        .union(candidates.select("*", F.lit(False)))
    )
    num_partitions = max(get_shuffle_partitions(spark), row_count // ROWS_PER_PARTITION)
    grouped = (
        flagged.toDF(*field_names, "is_new")
        .repartition(num_partitions, *field_names)
        .groupBy(*field_names)
    )
    append_batch(
        location,
        grouped.agg(F.bool_and("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new"),
        batch_id,
    )
    return previous, read_batches(F.col("batch") == batch_id)


def merge_batch(
    table: KeyedTable,
    changes: DataFrame,
    batch_id: int,
    delete_when: Column | None = None,
) -> None:
    """Merge a micro-batch using its ID as the table version, so a batch replayed on restart is applied once."""
    if batch_id < table.next_version() - 1:
        raise RuntimeError(
            f"{table.location} is ahead of the stream's checkpoint; they must be kept together"
        )
    if not table.merge(changes, batch_id, delete_when):
        # Spark commits a batch's state only when its rows are consumed.
        changes.write.format("noop").mode("append").save()

"""Persistent tables with one row per digest, bucketed so that joins do not shuffle them."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from rollbook.session import get_shuffle_partitions
from rollbook.sources.storage import Storage

_BUCKETS_MARKER = "_buckets_"


class DigestTable:
    """A Parquet table at ``location``, bucketed and sorted by ``digest``, with additional ``columns`` given as DDL.

    ``buckets`` (default: the session's shuffle partitions) only applies to a new table. The count is stored with
    the data, so later sessions can open the table without a metastore. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: str,
        buckets: int | None = None,
    ) -> None:
        storage = Storage(spark, location)
        location = storage.qualified(location)
        markers = storage.names_in(f"{location}/layout")
        if markers:
            self._buckets = int(markers[0].removeprefix(_BUCKETS_MARKER))
        else:
            self._buckets = buckets or get_shuffle_partitions(spark)
            storage.make_folder(f"{location}/rows")
            storage.create_marker(f"{location}/layout/{_BUCKETS_MARKER}{self._buckets}")
        self._spark = spark
        self._name = f"digests_{hashlib.sha256(location.encode()).hexdigest()[:32]}_{self._buckets}"
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._name} (digest string, {columns})
            USING parquet OPTIONS (compression 'zstd')
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self._buckets} BUCKETS LOCATION '{escaped_location}/rows'"""
        )

    def read(self) -> DataFrame:
        self._spark.catalog.refreshTable(self._name)
        return self._spark.table(self._name)

    def unknown(self, df: DataFrame) -> DataFrame:
        """Return the rows whose digest is not stored, using a sort-merge anti-join that shuffles only ``df``."""
        stored_digests = self.read().select("digest").hint("merge")
        return df.repartition(self._buckets, "digest").join(
            stored_digests, "digest", "left_anti"
        )

    def add(self, df: DataFrame) -> None:
        """Idempotently append the rows whose digest is not yet stored. ``df`` must have one row per digest."""
        self.unknown(df).select(*self.read().columns).write.insertInto(self._name)

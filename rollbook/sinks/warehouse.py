"""A warehouse of named Parquet tables under one root folder, persisted across sessions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sinks.keyed_table import KeyedTable
from rollbook.sources.scratch import create_workspace
from rollbook.sources.storage import Storage


def create_empty_table(
    spark: SparkSession, column_types: Mapping[str, str]
) -> DataFrame:
    """Create an empty DataFrame with the given column names and types."""
    return spark.range(0).select(
        *(
            F.lit(None).cast(data_type).alias(name)
            for name, data_type in column_types.items()
        )
    )


class Warehouse:
    """Tables stored at ``<root>/<name>``. The root defaults to a new folder in shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or create_workspace(spark, "warehouse")

    def location(self, name: str) -> str:
        # Require an identifier to prevent path traversal outside the root when a table is overwritten.
        if not name.isidentifier():
            raise ValueError(f"not a table name: {name!r}")
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return Storage(self.spark, self.root).exists(self.location(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name))

    def create_if_absent(self, name: str, column_types: Mapping[str, str]) -> None:
        if not self.exists(name):
            create_empty_table(self.spark, column_types).write.mode("ignore").parquet(
                self.location(name)
            )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table's data and schema, and return the stored table.

        The write is not atomic: a failed job leaves the table incomplete until it is retried. Use this for
        tables that can be rebuilt from their source, and `keyed` for state that must survive a failure.
        """
        df.write.mode("overwrite").parquet(self.location(name))
        return self.spark.read.schema(df.schema).parquet(self.location(name))

    def keyed(self, name: str, keys: Sequence[str]) -> KeyedTable:
        """Return a table that supports upserts and deletes by key."""
        return KeyedTable(self.spark, self.location(name), keys)

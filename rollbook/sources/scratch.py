"""Intermediate results stored in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rollbook.session import is_local
from rollbook.sources.storage import Storage

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_locations: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``). Only a local session may leave it unset."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
    return spark.sparkContext.getCheckpointDir()


def create_workspace(
    spark: SparkSession, purpose: str, *, until_exit: bool = False
) -> str:
    """Create a shared folder for job output when the caller has not specified a location."""
    root = get_shared_root(spark)
    return Storage(spark, root).new_folder(
        root, f"rollbook-{purpose}", until_exit=until_exit
    )


def temporary_workspace(
    spark: SparkSession, purpose: str
) -> AbstractContextManager[str]:
    """Create a shared folder that is deleted when the ``with`` block exits."""
    root = get_shared_root(spark)
    return Storage(spark, root).temporary_folder(root, f"rollbook-{purpose}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the ``with`` block on exit. Long-running jobs need this cleanup."""
    with temporary_workspace(spark, "steps") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. The copy is kept until the scope or application ends.

    Unlike `DataFrame.checkpoint`, a Parquet copy allows downstream column pruning and gives the
    optimizer accurate size statistics, so it is broadcast only if it is small.
    """
    spark = df.sparkSession
    folder = _scope_folder.get() or create_workspace(spark, "steps", until_exit=True)
    location = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(location, partitionBy=partition_by)
    materialized = spark.read.schema(df.schema).parquet(location)
    _locations[materialized] = location
    return materialized


def release(*dfs: DataFrame) -> None:
    """Delete the files of `materialize` results that will not be read again, such as earlier loop iterations."""
    for df in dfs:
        location = _locations.pop(df)
        Storage(df.sparkSession, location).remove_own(location)


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with aggregate metrics observed in the same pass."""
    observation = Observation()
    materialized = materialize(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized, observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count."""
    materialized, metrics = materialize_with_metrics(df, rows=F.count("*"))
    return materialized, metrics["rows"]

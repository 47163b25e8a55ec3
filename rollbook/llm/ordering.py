"""Compute global row indexes and running totals without shuffling all rows into a single partition.

Rows are range-partitioned and materialized, so the sampled range bounds stay fixed if an executor is lost.
Only one aggregate per partition is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.sources.scratch import materialize

_RANGE_COLUMN = "range_no"
# monotonically_increasing_id() stores the row index within a partition in its lowest 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def lookup_by_index(values: Iterable[int], index: Column) -> Column:
    """Look up a zero-based index in a short list of integers, returning null if it is out of bounds."""
    return F.get(
        F.expr(f"array({', '.join(f'{value}L' for value in values)})"),
        index.cast("int"),
    )


def add_row_index(
    df: DataFrame, output_col: str, *order_by: Column | str
) -> tuple[DataFrame, int]:
    """Return ``df`` with a zero-based row index, and its row count. It is read twice, so materialize it first."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    indexed = materialize(
        sorted_df.withColumns(
            {_RANGE_COLUMN: F.spark_partition_id(), output_col: local_index}
        )
    )
    offsets = _compute_range_offsets(indexed, F.count("*"))
    return (
        indexed.withColumn(
            output_col,
            F.col(output_col) + lookup_by_index(offsets, F.col(_RANGE_COLUMN)),
        ).drop(_RANGE_COLUMN),
        offsets[-1],
    )


def with_running_total(
    df: DataFrame, output_col: str, value_col: str, *order_by: Column | str
) -> DataFrame:
    """Add ``output_col`` with the running total of the integer column ``value_col``, including the current row."""
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn(
            _RANGE_COLUMN, F.spark_partition_id()
        )
    )
    window = (
        Window.partitionBy(_RANGE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = lookup_by_index(
        _compute_range_offsets(partitioned, F.sum(value_col)), F.col(_RANGE_COLUMN)
    )
    return partitioned.withColumn(
        output_col, offset + F.sum(value_col).over(window)
    ).drop(_RANGE_COLUMN)


def _compute_range_offsets(partitioned: DataFrame, agg_expr: Column) -> list[int]:
    totals = dict(partitioned.groupBy(_RANGE_COLUMN).agg(agg_expr).collect())
    return list(
        accumulate(
            (totals.get(range_id, 0) for range_id in range(max(totals, default=0) + 1)),
            initial=0,
        )
    )

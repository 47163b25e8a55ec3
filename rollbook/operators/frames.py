"""General-purpose DataFrame helpers."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filled(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (default: all). Unlike `dropna`, this allows predicate pushdown."""
    return df.filter(
        reduce(
            operator.and_, (F.col(name).isNotNull() for name in columns or df.columns)
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Apply `union_all`, adding each DataFrame's name as the first column."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )

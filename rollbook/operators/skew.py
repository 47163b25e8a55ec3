"""Skew-aware joins and aggregations for tables dominated by one key, such as a shared guest card.

These helpers only control how rows are partitioned. They never affect results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.session import get_shuffle_partitions

# A key with fewer rows than this cannot cause a straggler task.
HOT_KEY_THRESHOLD = 20_000
# A key with more rows than this is too large for a single task.
_ROWS_PER_TASK = 2_000_000
# Target partition size. Spark coalesces by compressed size, which leaves millions of attendance rows to hash or sort.
ROWS_PER_PARTITION = 400_000
# Above this partition count Spark sorts shuffle output in memory, so partitions grow up to `_ROWS_PER_TASK` instead.
_BYPASS_MERGE_THRESHOLD = 200
# Maximum number of hot keys tracked individually. Any others are treated like the smallest tracked key.
_MAX_TRACKED_KEYS = 1_000
# Expected number of sampled rows for a key right at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 20
# Salts hash to random partitions, so an even distribution needs many salts per partition.
_SALTS_PER_PARTITION = 64
# A lookup row is replicated once per this many rows of its key.
_ROWS_PER_SALT = 64
SALT_COLUMN = "skew_salt"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of a column, with approximate counts in ``rows``. Null is always treated as hot.

    Values scoped ``within`` other columns, such as ids within a site, are counted per scope and stored as hashes.
    ``total_rows`` is the table's approximate row count, and ``most_salts`` caps the number of salts per key.
    """

    column: str
    rows: Mapping[Hashable, int] = field(default_factory=dict)
    within: Sequence[str] = ()
    total_rows: int = 0
    most_salts: int | None = None

    @classmethod
    def find(
        cls,
        df: DataFrame,
        column: str,
        threshold: int = HOT_KEY_THRESHOLD,
        within: Sequence[str] = (),
    ) -> HotKeys:
        """Estimate which values have at least ``threshold`` rows by sampling the column in a single scan."""
        fraction = _SAMPLES_PER_HOT_KEY / threshold
        keys = df.select(cls(column, within=within).key().alias(column))
        # PySpark ignores the seed unless the fraction is also passed by keyword.
        counts = keys.sample(fraction=fraction, seed=0).rollup(column).count()
        # Two rollup rows have a null key: the null group and the grand total, which has the largest count.
        top_counts = (
            counts.filter(F.col("count") >= _SAMPLES_PER_HOT_KEY)
            .orderBy(F.desc("count"))
            .take(_MAX_TRACKED_KEYS + 2)
        )
        estimates = [
            (value, int(sample_count / fraction))
            for value, sample_count in top_counts
            if value is not None
        ]
        return cls(
            column,
            dict(estimates[:_MAX_TRACKED_KEYS]),
            within,
            int(top_counts[0][1] / fraction) if top_counts else 0,
        )

    def key(self) -> Column:
        """Return an expression for each row's key, in the form stored in ``rows``."""
        value = F.col(self.column)
        if not self.within:
            return value
        parts = (F.col(name).cast("string") for name in (*self.within, self.column))
        return F.when(value.isNotNull(), F.xxhash64(*parts))

    def matches(self) -> Column:
        key = self.key()
        return key.isNull() | key.isin(*self.rows)

    def untracked_rows(self) -> int:
        """Return an upper bound on an untracked key's row count if the tracking limit was reached, otherwise 0."""
        return min(self.rows.values()) if len(self.rows) >= _MAX_TRACKED_KEYS else 0

    def spread(self, rows: DataFrame) -> DataFrame:
        """Add `SALT_COLUMN` and repartition by key and salt, so `distinct` and `salted_join` can share one shuffle."""
        return repartition_by_keys(
            _add_salt(rows, self), self.total_rows, self.column, SALT_COLUMN
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split into non-skewed rows, repartitioned by the column, and potentially skewed rows, left as they are."""
        # If the tracking limit was filled by oversized keys, others may be missing, so treat every row as skewed.
        is_skewed = (
            F.lit(True) if self.untracked_rows() > _ROWS_PER_TASK else self.matches()
        )
        return repartition_by_keys(
            rows.filter(~is_skewed), self.total_rows, self.column
        ), rows.filter(is_skewed)


def repartition_by_keys(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, using the estimated ``row_count`` to keep partition size bounded at any table size."""
    if row_count <= ROWS_PER_PARTITION:
        return rows.repartition(*keys)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    target_partitions = min(
        math.ceil(row_count / ROWS_PER_PARTITION), _BYPASS_MERGE_THRESHOLD
    )
    return rows.repartition(
        max(cores, target_partitions, math.ceil(row_count / _ROWS_PER_TASK)), *keys
    )


def transform_per_key(
    rows: DataFrame,
    column: str,
    transform: Transform,
    reduce_hot: Transform = lambda rows: rows,
    unpacked_rows: int | None = None,
) -> DataFrame:
    """Apply a per-key ``transform``, such as deduplication followed by aggregation, in one shuffle.

    Non-skewed rows are partitioned by key once; every step, and any later join on the key, reuses that partitioning.
    Hot keys go through each step's own shuffle, with map-side aggregation. They must be reduced to a
    few rows, either by ``transform`` or by ``reduce_hot``, which is applied to hot keys only.
    If ``transform`` explodes the input into many more rows, pass the exploded row count as ``unpacked_rows``.
    """
    hot_keys = HotKeys.find(rows, column)
    hot_keys = replace(hot_keys, total_rows=unpacked_rows or hot_keys.total_rows)
    non_skewed, skewed = hot_keys.split(rows)
    return transform(non_skewed).unionByName(
        repartition_by_keys(reduce_hot(transform(skewed)), hot_keys.total_rows, column)
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    hot: HotKeys,
    how: str = "inner",
) -> DataFrame:
    """Equi-join with salting: spread the distinct ``rows`` of hot keys across tasks and replicate their ``lookup`` rows.

    AQE skew join handling does not apply when one side is already partitioned by an
    aggregation, which is the usual case here. ``how`` must be inner, left, left_semi or left_anti.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied rows")
    if SALT_COLUMN not in rows.columns:
        if not hot.rows and how in ("inner", "left_semi"):
            return rows.join(lookup, list(on), how)
        rows = _add_salt(rows, hot)
    return rows.join(_copied(lookup, hot), [*on, SALT_COLUMN], how).drop(SALT_COLUMN)


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Detect hot keys and run a `salted_join` on a single join key. ``rows`` should be cheap to scan."""
    return salted_join(rows, lookup, [key], HotKeys.find(rows, key), how)


@contextmanager
def repeated_join(
    rows: DataFrame, on: Sequence[str], hot: HotKeys
) -> Iterator[Transform]:
    """Yield a function that runs an inner `salted_join` against a given lookup table, for use in loops.

    ``rows`` is partitioned, sorted and cached once, so each join shuffles only its lookup table.
    It should be read from a stored table, so that partitions lost with an executor are recomputed from there.
    """
    keys = [*on, SALT_COLUMN]
    num_partitions = min(
        get_shuffle_partitions(rows.sparkSession), 1 + rows.count() // HOT_KEY_THRESHOLD
    )
    cached = (
        _add_salt(rows, hot)
        .repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys)
        .persist()
    )
    try:
        yield lambda lookup: cached.join(_copied(lookup, hot), keys).drop(SALT_COLUMN)
    finally:
        cached.unpersist()


def with_group_aggregates(
    rows: DataFrame,
    group_keys: Sequence[str],
    **aggregates: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group aggregates to each distinct row, like a window function but without sending a group to one task.

    Each aggregate is a (function, argument) pair, as in ``size=(F.sum, F.lit(1))``. The function must
    be able to merge its own partial results, as sum, min and max do. Group keys must not be null.
    """
    salted = rows.withColumn(
        SALT_COLUMN, F.pmod(F.hash("*"), F.lit(_get_max_salts(rows)))
    )
    partial = salted.groupBy(*group_keys, SALT_COLUMN).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    group_window = Window.partitionBy(*group_keys)
    merged = partial.withColumns(
        {
            name: agg_fn(name).over(group_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted.join(merged, [*group_keys, SALT_COLUMN]).drop(SALT_COLUMN)


def _add_salt(rows: DataFrame, hot: HotKeys) -> DataFrame:
    # Null keys never match, so their rows can go to any partition and need no replicated lookup rows.
    salt = F.when(F.col(hot.column).isNull(), F.hash("*")).otherwise(
        F.pmod(F.hash("*"), _get_salt_count(rows, hot))
    )
    return rows.withColumn(SALT_COLUMN, salt)


def _copied(lookup: DataFrame, hot: HotKeys) -> DataFrame:
    salts = F.sequence(F.lit(0), _get_salt_count(lookup, hot) - 1)
    return lookup.filter(F.col(hot.column).isNotNull()).withColumn(
        SALT_COLUMN, F.explode(salts)
    )


def _get_salt_count(rows: DataFrame, hot: HotKeys) -> Column:
    """Return the number of salts for each row's key."""
    if not hot.rows:
        return F.lit(1)
    max_salts = hot.most_salts or _get_max_salts(rows)
    salt_counts = F.lit(
        [min(max_salts, 1 + count // _ROWS_PER_SALT) for count in hot.rows.values()]
    )
    hot_salt_count = F.map_from_arrays(F.lit(list(hot.rows)), salt_counts)[hot.key()]
    return F.when(hot.matches(), hot_salt_count).otherwise(
        min(max_salts, 1 + hot.untracked_rows() // _ROWS_PER_TASK)
    )


def _get_max_salts(rows: DataFrame) -> int:
    return _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)

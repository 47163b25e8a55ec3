"""Skew-resistant pair generation for results that must list every matched pair.

Group members are split into tiles of bounded size. The join key includes both tile numbers, so even the tile
pairs of a single group are distributed across all tasks. Every generated pair is part of the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.skew import skew_aware_join
from rollbook.session import get_shuffle_partitions

TILE_SIZE = 256


def tiles(
    df: DataFrame, group_column: str, member_column: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Bucket distinct rows into ``group_column``, ``last_tile``, ``tile`` and about ``tile_size`` sorted ``members``."""
    last_tile = F.ceil(F.count("*") / tile_size) - 1
    large_groups = (
        df.groupBy(group_column)
        .agg(last_tile.alias("last_tile"))
        .filter(F.col("last_tile") > 0)
    )
    joined = skew_aware_join(df, large_groups, group_column, "left").fillna(
        0, "last_tile"
    )
    tile = F.pmod(F.xxhash64(member_column), F.col("last_tile") + 1).alias("tile")
    return joined.groupBy(group_column, "last_tile", tile).agg(
        F.sort_array(F.collect_list(member_column)).alias("members")
    )


def pair_tiles_within_groups(tiles_df: DataFrame, group_column: str) -> DataFrame:
    """Pair each tile with itself and its group's later tiles, as ``members_a``, ``members_b`` and ``same_tile``."""
    tile = F.col("tile")
    side_a = tiles_df.select(
        group_column, tile, _explode_range(tile, F.col("last_tile")), "members"
    )
    side_b = tiles_df.select(
        group_column, _explode_range(F.lit(0), tile), tile, "members"
    )
    join_keys = [group_column, "tile_a", "tile_b"]
    joined = side_a.toDF(*join_keys, "members_a").join(
        side_b.toDF(*join_keys, "members_b").hint("merge"), join_keys
    )
    return joined.select(
        "members_a",
        "members_b",
        (F.col("tile_a") == F.col("tile_b")).alias("same_tile"),
    )


def pair_tiles_across_groups(
    tiles_df: DataFrame, group_column: str, group_pairs: DataFrame
) -> DataFrame:
    """Pair all tiles across the two groups in each ``group_pairs`` row, with the `pair_tiles_within_groups` schema."""
    joined = group_pairs.toDF("group_a", "group_b")
    last_tiles = tiles_df.select(group_column, "last_tile").distinct()
    for side in "ab":
        joined = joined.join(
            last_tiles.toDF(f"group_{side}", f"last_{side}"), f"group_{side}"
        )
    for side in "ab":
        join_keys = [f"group_{side}", f"tile_{side}"]
        members = tiles_df.select(group_column, "tile", "members").toDF(
            *join_keys, f"members_{side}"
        )
        joined = joined.withColumn(
            join_keys[1], _explode_range(F.lit(0), F.col(f"last_{side}"))
        ).join(members.hint("merge"), join_keys)
    return joined.select("members_a", "members_b", F.lit(False).alias("same_tile"))


def explode_tile_pairs(tile_pairs: DataFrame) -> DataFrame:
    """Explode ``members_a`` and ``members_b`` into one row per pair of different members, with ``a`` < ``b``.

    Where ``same_tile`` is true, both arrays come from the same tile and each pair is emitted once.
    """
    extra_columns = [
        name
        for name in tile_pairs.columns
        if name not in ("members_a", "members_b", "same_tile")
    ]
    partitioned = tile_pairs.repartition(
        get_shuffle_partitions(tile_pairs.sparkSession), "members_a", "members_b"
    )
    exploded_a = partitioned.select(
        *extra_columns,
        "members_b",
        "same_tile",
        F.posexplode("members_a").alias("index", "a"),
    )
    start = F.when(F.col("same_tile"), F.col("index") + 2).otherwise(1)
    pairs = exploded_a.select(
        *extra_columns,
        "a",
        F.explode(F.slice("members_b", start, F.size("members_b"))).alias("b"),
    )
    return pairs.filter(F.col("a") != F.col("b")).select(
        *extra_columns, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )


def _explode_range(first: Column, last: Column) -> Column:
    return F.explode_outer(F.sequence(first.cast("long"), last))

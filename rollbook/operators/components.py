"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.skew import HOT_KEY_THRESHOLD, HotKeys, salted_join
from rollbook.sources.scratch import materialize, materialize_with_count, release

# At or below this edge count, single-task union-find is faster than scheduling more contraction iterations.
UNION_FIND_MAX_EDGES = 10_000


def connected_components(
    edges: DataFrame, union_find_max_edges: int = UNION_FIND_MAX_EDGES
) -> DataFrame:
    """Return the ``component`` of every ``node`` connected to another, given undirected edges ``a``, ``b``.

    A component is identified by one of its nodes. Each iteration relabels every node with whichever of itself
    and its neighbours has the lowest hash. This shrinks the graph by a constant fraction regardless of topology,
    so even a long chain needs only a logarithmic number of iterations, each cheaper than the previous one.
    """
    edges, edge_count = materialize_with_count(_normalize_edges(edges))
    contractions = []
    while edge_count > union_find_max_edges or not contractions:
        labels = materialize(_find_min_neighbours(edges, seed=len(contractions)))
        contractions.append((labels, _find_hot_nodes(labels, "component", edge_count)))
        relabeled = edges
        for endpoint in ("a", "b"):
            relabeled = _relabel_nodes(
                relabeled, labels, _find_hot_nodes(edges, endpoint, edge_count)
            )
        previous_edges = edges
        edges, edge_count = materialize_with_count(_normalize_edges(relabeled))
        release(previous_edges)

    components = _union_find(edges)
    for labels, hot_keys in reversed(contractions):
        components = _relabel_nodes(labels, components, hot_keys)
    components = materialize(components)
    release(edges, *(labels for labels, _ in contractions))
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(F.xxhash64(F.lit(seed), name).alias("hash"), F.col(name).alias("node"))
        for name in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(*endpoints).alias("lower_end"),
    )
    return candidates.groupBy("node").agg(F.min("lower_end")["node"].alias("component"))


def _find_hot_nodes(df: DataFrame, column: str, edge_count: int) -> HotKeys:
    return (
        HotKeys.find(df, column) if edge_count > HOT_KEY_THRESHOLD else HotKeys(column)
    )


def _relabel_nodes(df: DataFrame, labels: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Replace each node in ``hot_keys.column`` with its component from ``labels``, if it has one."""
    lookup = labels.select(
        F.col("node").alias(hot_keys.column), F.col("component").alias("moved_to")
    )
    joined = salted_join(df, lookup, [hot_keys.column], hot_keys, "left")
    return joined.withColumn(
        hot_keys.column, F.coalesce("moved_to", hot_keys.column)
    ).select(*df.columns)


def _union_find(edges: DataFrame) -> DataFrame:
    # Nested functions are serialized by value, so executors do not need this package installed.
    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict[Hashable, Hashable] = {}

        def find_root(node: Hashable) -> Hashable:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = parents[parent]
                node = parent
            return node

        for batch in batches:
            for edge in batch.to_pylist():
                parents[find_root(edge["a"])] = find_root(edge["b"])
        if parents:
            yield pa.record_batch(
                [list(parents), [find_root(node) for node in parents]],
                schema=batch.schema,
            )

    return (
        edges.coalesce(1)
        .mapInArrow(label_components, edges.schema)
        .toDF("node", "component")
    )

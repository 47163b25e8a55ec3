"""Shard documents by balanced label propagation (Ugander and Backstrom, WSDM 2013), using only built-in functions.

Rows are first assigned round-robin. In each pass, linked rows propose a move to the shard with most of their
neighbours, and quotas accept the moves that can be paired as swaps or fit in spare capacity. Unlinked rows do not
affect the edge cut, so they skip the iterations and fill the remaining capacity at the end.
"""

from __future__ import annotations

from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rollbook.llm.documents import (
    fetch_documents,
    doc_key_columns,
    row_hash,
    text_or_empty,
)
from rollbook.llm.ordering import lookup_by_index, add_row_index
from rollbook.operators.skew import HotKeys, skew_aware_join, salted_join
from rollbook.session import get_shuffle_partitions
from rollbook.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)

MAX_PASSES = 8


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    links: DataFrame | None = None,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Return each row's `DOC_KEY_COLUMNS`, ``n_bytes``, ``text_crc32``, ``shard`` and ``slot`` within the shard.

    Shards and slots are zero-based, and slots are contiguous. Shard sizes differ by at most one row, and every
    pass that moves a row reduces the edge cut. Identical texts are linked to their first occurrence, and ``links``
    adds edges between the ids ``a`` and ``b``; unknown and null endpoints are ignored. A group too large for one
    shard overflows into the others.

    Null texts are treated as empty, text length is ignored, and each duplicate of a document gets its own slot.
    Ties are broken deterministically by hash. Empty input produces an empty result, and other columns are ignored.
    """
    text_stats = [
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    ]
    return _with_shard_and_slot(
        docs.select(*doc_key_columns(), *text_stats), num_shards, links, max_passes
    )


def shard_documents(
    docs: DataFrame, num_shards: int, links: DataFrame | None = None
) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row of ``docs`` as in `assign_shards`, replacing columns of those names.

    Rows with the same id and text keep their own values in the other columns.
    """
    assignments = _with_shard_and_slot(
        docs.select(*doc_key_columns(), row_hash(docs)), num_shards, links, MAX_PASSES
    )
    return fetch_documents(docs, materialize(assignments), skewed=True)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write a new Parquet table partitioned by shard, with files and rows in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.parquet(output_dir, partitionBy="shard")


def _with_shard_and_slot(
    df: DataFrame, num_shards: int, links: DataFrame | None, max_passes: int
) -> DataFrame:
    """Add ``shard`` and ``slot`` to a narrow DataFrame with `DOC_KEY_COLUMNS`. Other columns only break ties."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    materialized = materialize(df)
    nodes, node_count = add_row_index(
        materialized, "node", "text_hash", *materialized.drop("text_hash").columns
    )
    capacities = [
        len(range(shard, node_count, num_shards)) for shard in range(num_shards)
    ]

    edges = materialize(_build_symmetric_edges(nodes, links))
    labels = _propagate_labels(edges, capacities, max_passes)
    labelled = materialize(nodes.join(labels.select("node", "shard"), "node", "left"))
    assignments = _with_slots(
        labelled, _count_rows_per_shard(labels, num_shards), capacities
    )
    release(materialized, edges, labels, labelled)
    return assignments.select(*df.columns, "shard", "slot")


def _build_symmetric_edges(nodes: DataFrame, links: DataFrame | None) -> DataFrame:
    """Build a (``node``, ``neighbour``) edge list containing each link in both directions."""
    text_groups = nodes.groupBy("text_hash").agg(
        F.min("node").alias("b"), F.count("*").alias("rows")
    )
    duplicates = materialize(text_groups.filter(F.col("rows") > 1))
    pairs = skew_aware_join(
        nodes.select("text_hash", F.col("node").alias("a")), duplicates, "text_hash"
    ).select("a", "b")
    if links is not None:
        node_lookup = materialize(
            nodes.groupBy("doc_id").agg(F.min("node").alias("node"))
        )
        id_pairs = resolved = links.select(
            F.col("a").cast("long"), F.col("b").cast("long")
        )
        for side in ("a", "b"):
            resolved = salted_join(
                resolved,
                node_lookup.withColumnRenamed("doc_id", side),
                [side],
                HotKeys.find(id_pairs, side),
            )
            resolved = resolved.withColumn(side, F.col("node")).drop("node")
        pairs = pairs.union(
            resolved.select(F.greatest("a", "b"), F.least("a", "b"))
        ).distinct()
    directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    ]
    return pairs.filter(F.col("a") != F.col("b")).select(F.inline(F.array(*directions)))


def _propagate_labels(
    edges: DataFrame, capacities: list[int], max_passes: int
) -> DataFrame:
    """Assign a ``shard`` to every linked ``node``, never exceeding a shard's capacity."""
    num_shards = len(capacities)
    hot_keys = HotKeys.find(edges, "neighbour")
    degrees = edges.groupBy("node").agg(F.count("*").alias("degree"))
    labels = materialize(
        degrees.withColumn("shard", (F.col("node") % num_shards).cast("int"))
    )
    for iteration in range(max_passes):
        proposals, proposal_count = materialize_with_count(
            _propose_moves(edges, labels, hot_keys, iteration)
        )
        if not proposal_count:
            release(proposals)
            break
        candidates = materialize(_drop_conflicting_moves(proposals, edges, hot_keys))
        free_slots = [
            capacity - load
            for capacity, load in zip(
                capacities, _count_rows_per_shard(labels, num_shards)
            )
        ]
        with_moves = labels.select("node", "degree", "shard").join(
            _select_moves_within_capacity(candidates, free_slots), "node", "left"
        )
        previous_labels = labels
        labels, metrics = materialize_with_metrics(
            with_moves.withColumn("shard", F.coalesce("target", "shard")),
            moves=F.count("target"),
        )
        release(proposals, candidates, previous_labels)
        if not metrics["moves"]:
            break
    return labels


def _propose_moves(
    edges: DataFrame, labels: DataFrame, hot_keys: HotKeys, iteration: int
) -> DataFrame:
    """Find nodes with more neighbours in a ``target`` shard than in their own; ``gain`` is the difference."""
    neighbour_labels = labels.select(
        F.col("node").alias("neighbour"), F.col("shard").alias("target")
    )
    votes = (
        salted_join(edges, neighbour_labels, ["neighbour"], hot_keys)
        .groupBy("node", "target")
        .count()
    )
    local_votes = F.sum(
        F.when(F.col("target") == F.col("shard"), F.col("count")).otherwise(0)
    )
    best_shard = F.max_by(
        "target", F.struct("count", F.xxhash64(F.lit(iteration), "node", "target"))
    )
    votes_by_node = votes.join(
        labels.select("node", "degree", "shard"), "node"
    ).groupBy("node", "degree", "shard")
    proposals = votes_by_node.agg(
        best_shard.alias("target"), (F.max("count") - local_votes).alias("gain")
    )
    return proposals.filter(F.col("gain") > 0).withColumn(
        "lot", F.xxhash64(F.lit(iteration), "node")
    )


def _drop_conflicting_moves(
    proposals: DataFrame, edges: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """When a node targets a shard that its neighbour is leaving, drop the move of the higher-degree node.

    This prevents neighbours from oscillating between shards and ensures that every computed gain is achieved.
    """
    sort_key = F.struct("degree", "lot", "node")
    inbound = proposals.select("node", "target", sort_key.alias("follower"))
    outbound = proposals.select(
        F.col("node").alias("neighbour"),
        F.col("shard").alias("target"),
        sort_key.alias("leaver"),
    )
    inbound_edges = salted_join(
        edges, inbound, ["node"], replace(hot_keys, column="node")
    )
    conflicts = salted_join(inbound_edges, outbound, ["neighbour", "target"], hot_keys)
    deferred_nodes = conflicts.select(
        F.greatest("follower", "leaver")["node"].alias("node")
    ).distinct()
    return proposals.join(deferred_nodes, "node", "left_anti")


def _select_moves_within_capacity(
    candidates: DataFrame, free_slots: list[int]
) -> DataFrame:
    """Return the ``node`` and ``target`` of accepted moves: swaps first, then moves into spare capacity.

    Higher gains take priority. Quotas are computed from counts per hash stripe, so no task ranks a whole shard.
    """
    stripe_bits = (
        1 + 4 * get_shuffle_partitions(candidates.sparkSession) // len(free_slots)
    ).bit_length()
    candidates = candidates.withColumn("stripe", F.shiftright("lot", 64 - stripe_bits))
    quota_keys = ["shard", "target", "gain", "stripe"]
    order_by = [F.desc("gain"), "shard", "stripe"]
    requested = F.col("count")

    pair_window = Window.partitionBy(
        F.least("shard", "target"), F.greatest("shard", "target")
    )
    to_higher_shard = F.sum(
        F.when(F.col("shard") < F.col("target"), requested).otherwise(0)
    ).over(pair_window)
    swap_count = F.least(
        to_higher_shard, F.sum(requested).over(pair_window) - to_higher_shard
    )
    demand = (
        candidates.groupBy(*quota_keys)
        .count()
        .withColumn("trades", swap_count)
        .repartition("target")
    )
    swap_quota = _allocate_in_order(
        requested,
        F.col("trades"),
        Window.partitionBy("target", "shard").orderBy(*order_by),
    )
    available = lookup_by_index(free_slots, F.col("target"))
    spare_quota = _allocate_in_order(
        requested - F.col("traded"),
        available,
        Window.partitionBy("target").orderBy(*order_by),
    )
    quotas = demand.withColumn("traded", swap_quota).select(
        *quota_keys, (F.col("traded") + spare_quota).alias("quota")
    )

    rank = F.row_number().over(Window.partitionBy(*quota_keys).orderBy("lot", "node"))
    ranked = candidates.join(quotas, quota_keys).withColumn("turn", rank)
    return ranked.filter(F.col("turn") <= F.col("quota")).select("node", "target")


def _allocate_in_order(
    requested: Column, available: Column, window: WindowSpec
) -> Column:
    """Allocate ``available`` greedily in window order, giving each row at most its ``requested`` amount."""
    prior_demand = F.sum(requested).over(window) - requested
    return F.greatest(F.least(requested, available - prior_demand), F.lit(0))


def _count_rows_per_shard(labels: DataFrame, num_shards: int) -> list[int]:
    counts = dict(labels.groupBy("shard").count().collect())
    return [counts.get(shard, 0) for shard in range(num_shards)]


def _with_slots(
    labelled: DataFrame, loads: list[int], capacities: list[int]
) -> DataFrame:
    """Assign slots by sorting rows into runs: each shard's linked rows, then unlinked rows to fill each shard."""
    num_shards = len(loads)
    run_lengths = [
        *loads,
        *(capacity - load for capacity, load in zip(capacities, loads)),
    ]
    run_starts = list(accumulate(run_lengths, initial=0))
    df, _ = add_row_index(
        labelled, "position", F.asc_nulls_last("shard"), F.xxhash64("node")
    )

    # Binary search for the last run that starts at or before the row's position.
    run, position = F.col("run"), F.col("position")
    df = df.withColumn("run", F.lit(0))
    for bit in reversed(range(len(run_lengths).bit_length())):
        candidate = run + (1 << bit)
        df = df.withColumn(
            "run",
            F.when(
                lookup_by_index(run_starts, candidate) <= position, candidate
            ).otherwise(run),
        )
    slot = (
        position
        - lookup_by_index(run_starts, run)
        + lookup_by_index([0] * num_shards + loads, run)
    )
    return df.withColumns({"shard": run % num_shards, "slot": slot})

"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, SIGCOMM 1989).

Each source queues its documents in shuffled order, once per epoch. A document's virtual finish time is the
source's cumulative word count, including that document, divided by the source's share of the mix. Sorting by
that time interleaves the sources so that every prefix has the target proportions, and the mix is the longest
prefix within the budget. Only ids and sizes are sorted; texts are fetched at the end.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.documents import (
    DOC_KEY_COLUMNS,
    ASCII_WHITESPACE,
    fetch_documents,
    doc_key_columns,
    text_or_empty,
)
from rollbook.llm.ordering import add_row_index, with_running_total
from rollbook.operators.frames import union_all
from rollbook.operators.skew import skew_aware_join
from rollbook.session import get_shuffle_partitions
from rollbook.sources.scratch import materialize, materialize_with_metrics, release

Weights = Mapping[str | None, float] | Sequence[float]

# A flow is a non-null key derived from the source name, encoded so that the null source sorts last.
_NAMED, _NAMELESS = "=", "~"


@dataclass(frozen=True)
class MixPlan:
    """A planned mix; both DataFrames include `DOC_KEY_COLUMNS`.

    ``documents`` has each document's ``size``, and the ``source_size`` and ``target`` of its source. ``queue``
    has one row per sampled occurrence, with its ``epoch``, ``finish_time`` and the running total ``words_so_far``.
    """

    documents: DataFrame
    queue: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``doc_id``, ``size``, ``source_size``, ``target`` and words ``taken`` in all epochs."""
        stat_columns = ("size", "source_size", "target")
        baseline = self.documents.select(
            *DOC_KEY_COLUMNS, *stat_columns, F.lit(0).alias("taken")
        )
        combined = union_all(
            [
                baseline,
                self.queue.select(*DOC_KEY_COLUMNS, F.col("size").alias("taken")),
            ]
        )
        aggregations = [
            *(F.max(name).alias(name) for name in stat_columns),
            F.sum("taken").alias("taken"),
        ]
        return combined.groupBy(*DOC_KEY_COLUMNS).agg(*aggregations).drop("text_hash")

    def rows(self, docs: DataFrame, *queue_columns: str) -> DataFrame:
        """Return one row of ``docs`` per sampled occurrence. Include ``words_so_far`` to sort them into mix order."""
        return fetch_documents(
            docs, self.queue.select(*DOC_KEY_COLUMNS, *queue_columns)
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with a budget of ``budget_share`` times the word count of ``docs``, allocated by ``source``.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence assigned
    round-robin to the sources in code point order. No document is sampled more than ``max_epochs`` times; an
    exhausted source's shortfall is redistributed to the others by weight. The same input and seed give the
    same mix on any cluster.

    Words are delimited by ASCII whitespace. Documents without words, including null texts, are never sampled,
    and long documents are never truncated. Null is treated as a separate source and sorts last. A duplicated
    document counts once, under the source that sorts first. Ties in finish time are broken by source.
    Empty input produces an empty mix, and other columns are ignored.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_share < 0
        or max_epochs < 1
    ):
        raise ValueError(
            "a mix needs weights and a budget that are not negative, and at least one epoch"
        )
    flow = F.coalesce(
        F.concat(F.lit(_NAMED), F.col("source").cast("string")), F.lit(_NAMELESS)
    )
    word_count = F.regexp_count(text_or_empty(), F.lit(f"[^{ASCII_WHITESPACE}]+")).cast(
        "long"
    )
    row_sizes = docs.select(
        *doc_key_columns(), flow.alias("flow"), word_count.alias("size")
    )
    doc_sizes = row_sizes.groupBy(*DOC_KEY_COLUMNS, "size").agg(
        F.min("flow").alias("flow")
    )
    doc_sizes, metrics = materialize_with_metrics(doc_sizes, words=F.sum("size"))
    budget = float(budget_share * (metrics["words"] or 0))

    flows = _with_weights(
        materialize(doc_sizes.groupBy("flow").agg(F.sum("size").alias("source_size"))),
        weights,
    )
    documents = skew_aware_join(
        doc_sizes, _with_targets(flows, budget, max_epochs), "flow"
    )
    finish_times = materialize(
        _compute_finish_times(documents, budget, max_epochs, seed)
    )
    queue = with_running_total(
        finish_times, "words_so_far", "size", "finish_time", "flow"
    )
    release(finish_times)
    return MixPlan(
        documents.drop("flow"),
        queue.filter(F.col("words_so_far") <= budget).drop("flow"),
    )


def _with_weights(flows: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        flow_keys = F.lit(
            [_NAMELESS if source is None else _NAMED + source for source in weights]
        )
        weight_map = F.map_from_arrays(
            flow_keys, F.lit([float(weight) for weight in weights.values()])
        )
        return flows.withColumn(
            "weight",
            F.coalesce(F.try_element_at(weight_map, F.col("flow")), F.lit(0.0)),
        )
    ranked, _ = add_row_index(flows, "rank", "flow")
    weight_index = (F.col("rank") % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in weights]), weight_index)
    )


def _with_targets(flows: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Set targets by water-filling: raise the words per unit weight until exhausted sources' shortfall is covered."""
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    level = 0.0
    while True:
        exhausted = capacity < weight * level
        allocated, active_weight = flows.agg(
            F.sum(F.when(exhausted, capacity)), F.sum(F.when(~exhausted, weight))
        ).first()
        next_level = (
            (budget - (allocated or 0)) / active_weight if active_weight else level
        )
        if next_level <= level:
            return flows.select(
                "flow", "source_size", F.least(capacity, weight * level).alias("target")
            )
        level = next_level


def _compute_finish_times(
    documents: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    """Compute finish times per source in hash order. The hash prefix splits large sources into even stripes."""
    last_epoch = F.least(
        F.floor(F.col("target") / F.col("source_size")), F.lit(max_epochs - 1)
    ).cast("int")
    queued = documents.filter((F.col("size") > 0) & (F.col("target") > 0))
    queued = queued.withColumn(
        "epoch", F.explode_outer(F.sequence(F.lit(0), last_epoch))
    )
    queued = queued.withColumn(
        "lot", F.xxhash64(F.lit(seed), "epoch", *DOC_KEY_COLUMNS)
    )
    stripe_bits = (4 * get_shuffle_partitions(documents.sparkSession)).bit_length()
    queued = queued.withColumn("stripe", F.shiftright("lot", 64 - stripe_bits))

    stripe_keys = ["flow", "epoch", "stripe"]
    offset = F.sum("words").over(
        Window.partitionBy("flow").orderBy("epoch", "stripe")
    ) - F.col("words")
    offsets = (
        queued.groupBy(*stripe_keys)
        .agg(F.sum("size").alias("words"))
        .select(*stripe_keys, offset.alias("before"))
    )
    source_words = F.col("before") + F.sum("size").over(
        Window.partitionBy(*stripe_keys).orderBy("lot", *DOC_KEY_COLUMNS)
    )
    finish_time = (source_words * budget / F.col("target")).alias("finish_time")
    return queued.join(offsets, stripe_keys).select(
        *DOC_KEY_COLUMNS, "flow", "epoch", "size", finish_time
    )

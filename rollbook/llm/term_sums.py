"""Join each document's term frequencies to per-term values and compute frequency-weighted sums.

Terms are a highly skewed join key, so the join is split in two. A bounded set of frequent terms is
broadcast and aggregated map-side. Only the remaining rare terms, which have no hot keys, are shuffled.
The choice of frequent terms never affects the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    iter_chunks,
    doc_key_columns,
    text_or_empty,
)
from rollbook.llm.terms import Terms
from rollbook.operators.skew import skew_aware_join
from rollbook.sources.scratch import materialize

# Together these limits cap the broadcast terms at 16 MB.
FREQUENT_TERMS = 1 << 18
_MAX_FREQUENT_TERM_BYTES = 64

Tokenize = Callable[[pa.Array], Terms]


def count_terms(docs: DataFrame, tokenize: Tokenize) -> DataFrame:
    """Return each distinct ``term`` and its total ``count`` across all documents."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            terms = tokenize(chunk["text"])
            yield pa.record_batch(
                {"term": terms.vocabulary, "count": np.bincount(terms.ids)}
            )

    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count_partition, "term string, count long"
    )
    return partial_counts.groupBy("term").agg(F.sum("count").alias("count"))


def select_frequent_terms(counts: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` of the most frequent short terms, using a histogram to avoid a global sort.

    ``counts`` should be the materialized output of `count_terms`.
    """
    short_terms = counts.filter(F.octet_length("term") <= _MAX_FREQUENT_TERM_BYTES)
    bucket = F.floor(4 * F.log2("count"))
    histogram = sorted(
        short_terms.groupBy(bucket).agg(F.count("*")).collect(), reverse=True
    )
    running_totals = accumulate(num_terms for _, num_terms in histogram)
    top_buckets = [
        bucket_id
        for (bucket_id, _), total in zip(histogram, running_totals)
        if total <= limit
    ]
    return short_terms.filter(
        bucket >= top_buckets[-1] if top_buckets else F.lit(False)
    )


def sum_over_terms(
    docs: DataFrame,
    tokenize: Tokenize,
    frequent_terms: DataFrame,
    lookup_values: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return one row per document: `DOC_KEY_COLUMNS`, ``n_bytes``, ``n_terms`` and each value summed over its terms.

    ``frequent_terms`` holds each ``term`` from `select_frequent_terms` and its numeric values. ``lookup_values``
    returns the same columns for a DataFrame of the remaining distinct terms; any term it omits contributes zero.
    """
    value_cols = [name for name in frequent_terms.columns if name != "term"]
    term_freqs = materialize(
        _compute_term_frequencies(docs, tokenize, frequent_terms.toArrow(), value_cols)
    )
    rare_terms = lookup_values(
        term_freqs.select("term").filter(F.col("term").isNotNull()).distinct()
    )
    joined = skew_aware_join(term_freqs, rare_terms, "term", "left")

    # Each duplicate of a document emits its own summary and rare-term rows, so divide by the number of copies.
    copies = F.count("summary")
    sizes = [F.max(f"summary.{name}").alias(name) for name in ("n_bytes", "n_terms")]
    rare_sums = {
        name: F.coalesce(F.sum(F.col("frequency") * F.col(name)), F.lit(0)) / copies
        for name in value_cols
    }
    sums = [
        (F.max(f"summary.{name}") + rare_sums[name]).alias(name) for name in value_cols
    ]
    return joined.groupBy(*DOC_KEY_COLUMNS).agg(*sizes, *sums)


def _compute_term_frequencies(
    docs: DataFrame, tokenize: Tokenize, frequent_terms: pa.Table, value_cols: list[str]
) -> DataFrame:
    """For each document, emit a ``summary`` row for frequent terms and a ``frequency`` row per rare ``term``."""
    # Index 0 is a zero-valued placeholder for all rare terms.
    value_arrays = {
        name: np.concatenate([[0.0], frequent_terms[name].to_numpy()])
        for name in value_cols
    }
    lookup_bc = docs.sparkSession.sparkContext.broadcast(
        (frequent_terms["term"].combine_chunks(), value_arrays)
    )

    def join_frequent_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequent_vocab, value_arrays = lookup_bc.value
        term_to_idx = {
            term: idx
            for idx, term in enumerate(
                frequent_vocab.to_numpy(zero_copy_only=False), start=1
            )
        }
        for chunk in iter_chunks(batches):
            terms = tokenize(chunk["text"])
            pairs, frequency = np.unique(
                terms.text_numbers() << 32 | terms.ids, return_counts=True
            )
            doc_idx, term_id = pairs >> 32, pairs & 0xFFFFFFFF
            value_idx = np.fromiter(
                map(term_to_idx.get, terms.distinct(), repeat(0)), np.int64
            )[term_id]

            totals = {
                "n_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
                "n_terms": terms.lengths,
            }
            for name, values in value_arrays.items():
                totals[name] = np.bincount(
                    doc_idx, frequency * values[value_idx], len(chunk)
                ).astype(float)
            keys = pa.table(chunk.select(DOC_KEY_COLUMNS))
            is_rare = value_idx == 0
            summaries = keys.append_column(
                "summary", pa.record_batch(totals).to_struct_array()
            )
            rare_rows = keys.take(doc_idx[is_rare]).append_column(
                "term", terms.vocabulary.take(term_id[is_rare])
            )
            rare_rows = rare_rows.append_column(
                "frequency", pa.array(frequency[is_rare])
            )
            yield from pa.concat_tables(
                [summaries, rare_rows], promote_options="default"
            ).to_batches()

    summary_fields = ", ".join(
        ["n_bytes long", "n_terms long", *(f"{name} double" for name in value_cols)]
    )
    schema = f"{DOC_KEY_SCHEMA}, summary struct<{summary_fields}>, term string, frequency long"
    return docs.select(*doc_key_columns(), text_or_empty()).mapInArrow(
        join_frequent_terms, schema
    )

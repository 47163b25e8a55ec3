"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending one end token.
The end token also serves as the context of the first word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import concat_ranges, mix64, compute_start_offsets
from rollbook.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    doc_key_columns,
    apply_text_udf,
    text_or_empty,
)
from rollbook.llm.frequency_filter import ESTIMATED_COUNTS, FrequencyFilter
from rollbook.llm.term_sums import (
    FREQUENT_TERMS,
    select_frequent_terms,
    sum_over_terms,
    count_terms,
)
from rollbook.llm.terms import Terms, tokenize_on_whitespace
from rollbook.operators.frames import union_all
from rollbook.sources.scratch import materialize_with_metrics

# Without a shared mount, every Python worker holds a copy of a broadcast filter.
MAX_BROADCAST_BYTES = 256 << 20
# Probing takes about 40 bytes of memory per byte of text, on top of that copy.
_SCORED_BYTES = 1 << 20
# The join path holds no copy, leaving room for larger blocks, which reduce duplicate n-gram lookups.
BLOCK_BYTES = 2 << 20
# Words never contain a space, so this cannot collide with one.
_END_TOKEN = " "


@dataclass(frozen=True)
class Smoothing:
    """Two-stage smoothing (Zhai and Lafferty, SIGIR 2002) on top of add-one unigrams.

    A context seen c times gets the interpolation weight ``trust * c / (c + prior)``; the rest goes to the next
    lower order. It requires only counts, and no token has zero probability.
    """

    order: int
    train_tokens: int
    distinct_tokens: int
    trust: float
    prior: float

    @property
    def unigram_total(self) -> int:
        """The sum of all add-one counts, plus one for out-of-vocabulary words."""
        return self.train_tokens + self.distinct_tokens + 1

    def log_probabilities(self, levels: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Compute each text's log10 probability from the filter levels per token (row) and n-gram order (column)."""
        positions = concat_ranges(0, lengths)
        count = np.minimum(ESTIMATED_COUNTS[levels[:, 0]], self.train_tokens)
        probability = (count + 1) / self.unigram_total
        for context_length in range(1, self.order):
            context_count = np.where(
                positions >= context_length - 1, np.roll(count, 1), 0
            )
            # An n-gram cannot be more frequent than its prefix or suffix; this cap removes many false positives.
            count = np.minimum(
                ESTIMATED_COUNTS[levels[:, context_length]],
                np.minimum(context_count, count),
            )
            probability += (
                self.trust
                * (count - context_count * probability)
                / (context_count + self.prior)
            )
        return pa.array(
            np.add.reduceat(np.log10(probability), compute_start_offsets(lengths))
        )


@dataclass(frozen=True)
class NgramModel:
    """A fitted model with the exact ``count`` per ``term`` in ``token_counts`` and quantised counts in ``ngrams``."""

    smoothing: Smoothing
    token_counts: DataFrame
    ngrams: FrequencyFilter


def fit_ngram_model(
    docs: DataFrame, order: int = 2, trust: float = 0.3, prior: float = 50.0
) -> NgramModel:
    """Count all n-grams of up to ``order`` tokens in every row's full ``text``, without pruning.

    Null text is treated as empty and yields only the end token. Duplicate rows count each time.
    """
    if order < 1 or not 0 <= trust < 1 or prior <= 0:
        raise ValueError(
            "order and prior must be positive, and trust at least 0 and below 1"
        )
    token_counts, metrics = materialize_with_metrics(
        count_terms(docs, _tokenize), tokens=F.sum("count"), distinct=F.count("*")
    )
    smoothing = Smoothing(
        order, metrics["tokens"] or 0, metrics["distinct"], trust, prior
    )

    def extract_valid_ngrams(texts: pa.Array) -> np.ndarray:
        keys, lengths = _hash_ngrams(texts, order)
        return keys[concat_ranges(0, lengths)[:, None] >= np.arange(order) - 1]

    return NgramModel(
        smoothing,
        token_counts,
        FrequencyFilter.count(
            docs, extract_valid_ngrams, order * smoothing.train_tokens
        ),
    )


def score_documents(
    docs: DataFrame,
    model: NgramModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    frequent_terms: int = FREQUENT_TERMS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the full text, and ``base_score`` is a baseline from exact add-one
    unigrams. A filter too large to broadcast is probed through a join, which gives the same scores.

    Null text is treated as empty, and duplicate documents are reported once. A model fitted on empty input has
    only the unknown token in its vocabulary, so all its scores are 0.
    Empty input produces an empty result, and other columns are ignored.
    """

    def compute_term_values(counts: DataFrame) -> DataFrame:
        return counts.select(
            "term",
            F.lit(1).alias("known"),
            F.log10(F.col("count") + 1).alias("log_count"),
        )

    frequent_values = compute_term_values(
        select_frequent_terms(model.token_counts, frequent_terms)
    )
    term_sums = sum_over_terms(
        docs,
        _tokenize,
        frequent_values,
        lambda _: compute_term_values(model.token_counts),
    )
    if model.ngrams.n_bytes <= max_broadcast_bytes:
        scores = _score_by_broadcast(docs, model.ngrams, model.smoothing)
    else:
        term_sums, metrics = materialize_with_metrics(
            term_sums, n_bytes=F.sum("n_bytes"), n_tokens=F.sum("n_terms")
        )
        scores = _score_by_join(
            docs,
            model.ngrams,
            model.smoothing,
            metrics["n_bytes"] or 0,
            metrics["n_tokens"] or 0,
        )
    base_scores = term_sums.select(
        *DOC_KEY_COLUMNS,
        F.col("n_terms").alias("n_tokens"),
        F.col("known").cast("long").alias("n_known"),
        (
            F.col("log_count")
            - F.col("n_terms") * math.log10(model.smoothing.unigram_total)
        ).alias("base_score"),
    )
    combined = union_all([base_scores, scores])
    agg_exprs = [
        F.max(name).alias(name)
        for name in combined.columns
        if name not in DOC_KEY_COLUMNS
    ]
    return combined.groupBy(*DOC_KEY_COLUMNS).agg(*agg_exprs).drop("text_hash")


def _score_by_broadcast(
    docs: DataFrame, ngrams: FrequencyFilter, smoothing: Smoothing
) -> DataFrame:
    get_levels = ngrams.broadcast()

    def score_texts(texts: pa.Array) -> pa.Array:
        keys, lengths = _hash_ngrams(texts, smoothing.order)
        encoded_keys = pa.array(keys.ravel()).dictionary_encode()
        levels = get_levels(encoded_keys.dictionary.to_numpy())[
            encoded_keys.indices.to_numpy()
        ]
        return smoothing.log_probabilities(levels.reshape(keys.shape), lengths)

    return docs.select(
        *doc_key_columns(),
        apply_text_udf(score_texts, "double", _SCORED_BYTES).alias("score"),
    )


def _score_by_join(
    docs: DataFrame,
    ngrams: FrequencyFilter,
    smoothing: Smoothing,
    n_bytes: int,
    n_tokens: int,
) -> DataFrame:
    """Score distinct documents, totalling ``n_bytes`` and ``n_tokens``, with one batched lookup per hash-partitioned block."""

    def unpack_documents(block: pa.Table) -> pa.Table:
        return pa.Table.from_struct_array(pc.list_flatten(block["members"]))

    def extract_keys(block: pa.Table) -> np.ndarray:
        keys, _ = _hash_ngrams(
            unpack_documents(block)["text"].combine_chunks(), smoothing.order
        )
        return keys.ravel()

    def score_block(block: pa.Table, lookup_result: pa.Table) -> pa.Table:
        block_docs = unpack_documents(block)
        keys, lengths = _hash_ngrams(
            block_docs["text"].combine_chunks(), smoothing.order
        )
        _, inverse = np.unique(keys, return_inverse=True)
        levels = np.frombuffer(b"".join(lookup_result["levels"][0].as_py()), np.int8)[
            inverse.reshape(keys.shape)
        ]
        return block_docs.select(DOC_KEY_COLUMNS).append_column(
            "score", smoothing.log_probabilities(levels, lengths)
        )

    # Block assignment depends only on a document's content, so a retried task requests the same keys.
    n_blocks = 1 + (n_bytes + n_tokens) // BLOCK_BYTES
    block_id = F.pmod(F.xxhash64(*DOC_KEY_COLUMNS), F.lit(n_blocks)).alias("block")
    block_docs = F.collect_set(F.struct(*DOC_KEY_COLUMNS, "text")).alias("members")
    blocks = (
        docs.select(*doc_key_columns(), text_or_empty())
        .groupBy(block_id)
        .agg(block_docs)
    )
    lookup_results = ngrams.look_up(
        blocks, extract_keys, n_blocks, smoothing.order * n_tokens
    )
    cogrouped = blocks.groupBy("block").cogroup(lookup_results.groupBy("block"))
    return cogrouped.applyInArrow(score_block, f"{DOC_KEY_SCHEMA}, score double")


def _tokenize(texts: pa.Array) -> Terms:
    words = tokenize_on_whitespace(texts)
    ids = np.insert(words.ids, np.cumsum(words.lengths), len(words.vocabulary))
    return Terms(
        pa.concat_arrays([words.vocabulary, pa.array([_END_TOKEN])]),
        ids,
        words.lengths + 1,
    )


def _hash_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the n-grams ending at each token (row) by order (column), and each text's token count.

    Each text is preceded by the previous text's end token, wrapping around for the first. Callers ignore
    n-grams that extend back beyond that token.
    """
    tokens = _tokenize(texts)
    keys = [tokens.hashes()]
    for _ in range(1, order):
        keys.append(mix64(np.roll(keys[-1], 1)) + keys[0])
    return np.stack(keys, axis=1), tokens.lengths

"""Tests for the frequency filter's guarantees and for language model scores against exact counts."""

from __future__ import annotations

import math
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import queries
from rollbook.llm.arrays import mix64
from rollbook.llm.frequency_filter import FrequencyFilter
from rollbook.llm.language_model import fit_ngram_model, score_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    deduplicate_documents,
    documents,
    generate_words,
    read_sample_rows,
    split_words,
)
from tests.support import data_dir, collect_rows


def ngrams_at_each_token(text: str | None, order: int) -> list[list[tuple]]:
    tokens = (None, *split_words(text), None)
    return [
        [tokens[end - size : end] for size in range(1, min(order, end) + 1)]
        for end in range(2, len(tokens) + 1)
    ]


def compute_exact_scores(
    train_rows: list[tuple], eval_rows: list[tuple], order: int
) -> list[tuple]:
    """Compute reference scores using exact n-gram counts instead of the frequency filter."""
    counts = Counter(
        ngram
        for _, text, *_ in train_rows
        for ngrams in ngrams_at_each_token(text, order)
        for ngram in ngrams
    )
    total = sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1

    def quantised_count(ngram: tuple) -> float:
        num_bits = counts[ngram].bit_length()
        return num_bits and (2 ** (num_bits - 1) + 2**num_bits - 1) / 2

    def probability(ngrams: list[tuple]) -> float:
        *lower_order, ngram = ngrams
        if not lower_order:
            return (quantised_count(ngram) + 1) / total
        context_count = quantised_count(ngram[:-1])
        weight = 0.3 * context_count / (context_count + 50)
        return weight * quantised_count(ngram) / (context_count or 1) + (
            1 - weight
        ) * probability(lower_order)

    rows = []
    for doc_id, text in deduplicate_documents(eval_rows):
        token_ngrams = ngrams_at_each_token(text, order)
        unigram_counts = [counts[ngrams[0]] for ngrams in token_ngrams]
        unigram_score = sum(math.log10((count + 1) / total) for count in unigram_counts)
        rows.append(
            (
                doc_id,
                len(unigram_counts),
                sum(map(bool, unigram_counts)),
                unigram_score,
                sum(math.log10(probability(g)) for g in token_ngrams),
            )
        )
    return rows


def assert_close(
    actual: list[tuple], expected: list[tuple], score_tolerance: float
) -> None:
    sorted_results = (
        sorted(rows, key=lambda row: (str(row[:3]), row[3]))
        for rows in (actual, expected)
    )
    for row, expected_row in zip(*sorted_results, strict=True):
        assert row == (
            *expected_row[:3],
            pytest.approx(expected_row[3], rel=1e-10),
            pytest.approx(expected_row[4], rel=score_tolerance),
        )


def test_filter_never_underestimates_and_rarely_overestimates(spark, monkeypatch):
    monkeypatch.setattr("rollbook.llm.frequency_filter._PARCEL_BYTES", 5_000)
    counts = np.array([1, 2, 3, 4, 100, 0, 0, 0] * 1_000)
    docs = documents(
        spark, [(key, f"{key} " * count) for key, count in enumerate(counts.tolist())]
    )
    freq_filter = FrequencyFilter.count(
        docs,
        lambda texts: mix64(np.array("".join(texts.to_pylist()).split(), np.uint64)),
        int(counts.sum()),
    )
    exact_levels = np.array([count.bit_length() for count in counts.tolist()])
    levels = freq_filter.broadcast()(mix64(np.arange(len(counts), dtype=np.uint64)))
    assert (levels >= exact_levels).all() and (levels > exact_levels).mean() < 0.02
    assert freq_filter.n_bytes < 1.6 * exact_levels.sum()


def test_filter_on_shared_mount_avoids_broadcast_and_returns_same_levels(
    spark, monkeypatch
):
    monkeypatch.setattr("rollbook.llm.frequency_filter._PARCEL_BYTES", 16)
    docs = documents(spark, [(key, f"{key} " * key) for key in range(1, 12)])
    freq_filter = FrequencyFilter.count(
        docs,
        lambda texts: mix64(np.array("".join(texts.to_pylist()).split(), np.uint64)),
        66,
    )
    keys = mix64(np.arange(500, dtype=np.uint64))
    with monkeypatch.context() as without_mount:
        without_mount.setattr(
            "rollbook.sources.storage.Storage.mounted_path", lambda *_: None
        )
        broadcast_levels = freq_filter.broadcast()(keys)
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda _: pytest.fail("each worker gets a copy"),
    )
    assert (
        broadcast_levels[1:12].all()
        and (freq_filter.broadcast()(keys) == broadcast_levels).all()
    )


def test_broadcast_and_distributed_scores_are_exact_without_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr("rollbook.llm.frequency_filter._BITS_PER_ENTRY", 1_024)
    monkeypatch.setattr("rollbook.llm.frequency_filter._KEYS_PER_SEGMENT", 100)
    monkeypatch.setattr("rollbook.llm.documents.CHUNK_BYTES", 300)
    monkeypatch.setattr("rollbook.llm.language_model._SCORED_BYTES", 300)
    monkeypatch.setattr("rollbook.llm.language_model.BLOCK_BYTES", 20_000)
    train_rows = EDGE_CASE_ROWS[:-2] + [
        (20 + i, "The cat sat on the mat . " * i) for i in range(9)
    ]
    eval_rows = EDGE_CASE_ROWS + [
        (20, "the cat sat on the mat ."),
        (21, ". mat the on sat cat the"),
    ]
    model = fit_ngram_model(documents(spark, train_rows), order=3)
    docs = documents(spark, eval_rows)
    expected = compute_exact_scores(train_rows, eval_rows, 3)
    assert expected[-2][4] > expected[-1][4] + 2
    assert_close(
        collect_rows(score_documents(docs, model, frequent_terms=3)), expected, 1e-9
    )
    assert_close(
        collect_rows(score_documents(docs, model, max_broadcast_bytes=0)),
        expected,
        1e-9,
    )


def test_scores_match_reference_on_sample_table(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    train_rows = [row for row in rows if crc32(b"%d" % row[0]) % 7 != 2]
    result = queries.language_model_scores(spark, data_dir("sf0.001")).toArrow()
    train_tokens = sum(len(split_words(text)) + 1 for _, text in train_rows)
    expected_split = {(row[0], row not in train_rows, train_tokens) for row in rows}
    assert (
        set(collect_rows(result.select(["doc_id", "held_out", "train_tokens"])))
        == expected_split
    )
    assert_close(
        collect_rows(result.drop_columns(["held_out", "train_tokens"])),
        compute_exact_scores(train_rows, rows, 2),
        0.05,
    )


def test_block_lookup_deduplicates_keys_and_matches_broadcast_filter(spark, table):
    def extract_keys(texts: pa.Array) -> np.ndarray:
        return mix64(np.array(" ".join(texts.to_pylist()).split(), np.uint64))

    texts = ["7 " * 5_000, " ".join(map(str, range(300))), "7 8 9 1000"]
    freq_filter = FrequencyFilter.count(
        documents(spark, enumerate(texts[:2])), extract_keys, 5_300
    )
    blocks = table("block long, text string", list(enumerate(texts)))
    levels_by_block = dict(
        collect_rows(
            freq_filter.look_up(
                blocks, lambda block: extract_keys(block["text"]), len(texts), 5_304
            )
        )
    )
    get_levels = freq_filter.broadcast()
    for block_id, text in enumerate(texts):
        assert (
            b"".join(levels_by_block[block_id])
            == get_levels(np.unique(extract_keys(pa.array([text])))).tobytes()
        )


@pytest.mark.parametrize("max_broadcast_bytes", [0, -1])
def test_empty_tables(spark, max_broadcast_bytes):
    empty_docs = documents(spark, [])
    model = fit_ngram_model(empty_docs)
    assert collect_rows(score_documents(empty_docs, model, max_broadcast_bytes)) == []
    unseen_docs = documents(spark, [(1, " ".join(generate_words(0, 3)))])
    assert collect_rows(score_documents(unseen_docs, model, max_broadcast_bytes)) == [
        (1, 4, 0, 0.0, 0.0)
    ]

"""Tests for token counts against the tokenizer library's full-text encoding."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from tokenizers import Tokenizer, normalizers

from rollbook.llm import queries
from rollbook.llm.documents import resolve_vocabulary_path
from rollbook.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    deduplicate_documents,
    documents,
    read_sample_rows,
)
from tests.support import collect_multiset, data_dir

FRAGMENTS = (
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "<|endof",
    "it's",
    "'LL",
    "'",
    "e\u0301",
    "\u0301",
    "Σ",
    "İ",
    "é",
    "à",
    "42",
    "½",
    "?!",
    "word",
    "中",
    "\U0001f393",
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\u00a0",
    "\u2009",
    "\x85",
    "\x1f",
    "\u200b",
    "\u3000",
)


def compute_expected_token_counts(tokenizer_file: str, rows: list[tuple]) -> Counter:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(tokenizer_file))
    return Counter(
        (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in deduplicate_documents(rows)
    )


@pytest.mark.parametrize(
    ("tokenizer_file", "frequent_terms"),
    [("word_bpe_49k.json", 30), ("byte_bpe_50k.json", 0)],
)
def test_counts_match_full_text_encoding(
    spark, monkeypatch, tokenizer_file, frequent_terms
):
    monkeypatch.setattr("rollbook.llm.documents.CHUNK_BYTES", 2_000)
    rng = random.Random(0)
    rows = EDGE_CASE_ROWS + [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))))
        for doc_id in range(100, 700)
    ]
    assert collect_multiset(
        count_tokens(documents(spark, rows), tokenizer_file, frequent_terms)
    ) == compute_expected_token_counts(tokenizer_file, rows)


def test_counts_and_token_limit_flag_on_sample_table(spark):
    expected = compute_expected_token_counts(
        queries.TOKENIZER_FILE, read_sample_rows("documents", "doc_id", "text")
    )
    assert collect_multiset(
        queries.token_counts(spark, data_dir("sf0.001"))
    ) == Counter((*row, row[2] > 2048) for row in expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_tables_without_any_text(spark, rows):
    assert collect_multiset(
        count_tokens(documents(spark, rows), "word_bpe_49k.json")
    ) == Counter((row[0], 0, 0) for row in rows)


def test_rejects_tokenizer_that_needs_context_across_pre_tokens(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizers.Prepend("#")
    tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="beyond their pre-token"):
        count_tokens(documents(spark, []), str(tmp_path / "prefixed.json"))

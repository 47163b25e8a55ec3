"""Exact token counts without encoding whole documents: each distinct pre-token is tokenized only once."""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollbook.llm.documents import is_sampled, resolve_vocabulary_path
from rollbook.llm.term_sums import (
    FREQUENT_TERMS,
    select_frequent_terms,
    sum_over_terms,
    count_terms,
)
from rollbook.llm.terms import Terms
from rollbook.sources.scratch import materialize, release

# Approximate number of documents sampled to find the pre-tokens frequent enough to broadcast.
_SAMPLE_DOCUMENTS = 20_000
_SEGMENT_CACHE_SIZE = 300_000
_IS_ASCII_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
# Possible final bytes of a UTF-8 whitespace character; the highest whitespace code point is U+3000.
_MAY_END_SPACE = np.isin(
    range(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)
_PROBE_TEXT = "It's  a trial,\n\n of 12\tcafés in the end. "


def count_tokens(
    docs: DataFrame, tokenizer_file: str, max_frequent_terms: int = FREQUENT_TERMS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per document, matching the ``tokenizers`` library's counts.

    Subword counts are computed once per distinct pre-token and joined to each document's pre-token
    frequencies, so token ID sequences are never built. No BOS or EOS token is added, and a special token
    inside a text counts as one token. The tokenizer's pre-tokens must end where whitespace begins, as in
    word-level and byte-level BPE; other tokenizers raise a ValueError.

    Null or empty text has zero bytes and tokens, text is never truncated, and duplicate documents are
    reported once. Empty input returns an empty result, and other columns are ignored.
    """
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(tokenizer_file))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    staged_tokenizer = _TwoStageTokenizer(
        docs.sparkSession.sparkContext.broadcast(tokenizer)
    )
    staged_tokenizer.check()

    def with_subword_counts(pre_tokens: DataFrame) -> DataFrame:
        def count_subwords(terms: pa.Array) -> pa.Array:
            return pa.array(
                map(staged_tokenizer.pieces, terms.to_numpy(zero_copy_only=False)),
                pa.int64(),
            )

        return pre_tokens.select(
            "term", F.arrow_udf(count_subwords, "long")("term").alias("pieces")
        )

    sampled_docs = docs.filter(is_sampled(_SAMPLE_DOCUMENTS / max(docs.count(), 1)))
    counts = materialize(count_terms(sampled_docs, staged_tokenizer.pre_tokens))
    sums = sum_over_terms(
        docs,
        staged_tokenizer.pre_tokens,
        with_subword_counts(select_frequent_terms(counts, max_frequent_terms)),
        with_subword_counts,
    )
    release(counts)
    return sums.select(
        "doc_id", "n_bytes", F.col("pieces").cast("long").alias("n_tokens")
    )


class _TwoStageTokenizer:
    """Run a tokenizer's two stages separately: text to pre-tokens, and pre-token to subwords."""

    def __init__(self, tokenizer: Broadcast) -> None:
        self._tokenizer = tokenizer
        self._special = {
            token.content
            for token in tokenizer.value.get_added_tokens_decoder().values()
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._remembered: dict[str, tuple[str, ...]] = {}

    def check(self) -> None:
        """Raise a ValueError if tokenizing each pre-token independently would give incorrect counts."""
        tokenizer = self._tokenizer.value
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        needs_context = any(
            tok.normalized or tok.lstrip or tok.rstrip or tok.single_word
            for tok in added_tokens
        )
        text = _PROBE_TEXT + _PROBE_TEXT.join(self._special)
        terms = self.pre_tokens(pa.array([text]))
        token_count = sum(map(self.pieces, terms.distinct()[terms.ids]))
        if needs_context or token_count != len(
            tokenizer.encode(text, add_special_tokens=False)
        ):
            raise ValueError(
                "this tokenizer's tokens depend on text beyond their pre-token"
            )

    def pieces(self, pre_token: str) -> int:
        return (
            1
            if pre_token in self._special
            else len(self._tokenizer.value.model.tokenize(pre_token))
        )

    def pre_tokens(self, texts: pa.Array) -> Terms:
        """Pre-tokenize texts, caching results per segment because the normalizer and pre-tokenizer are slow."""
        if len(self._remembered) > _SEGMENT_CACHE_SIZE:
            self._remembered.clear()
        segments = _split_segments(texts)
        pre_token_lists = [
            self._remembered.get(segment) or self._cut(segment)
            for segment in segments.distinct()
        ]
        return segments.split(pa.array(pre_token_lists, pa.list_(pa.string())))

    def _cut(self, segment: str) -> tuple[str, ...]:
        pre_tokens = tuple(
            chain.from_iterable(
                map(self._cut_plain, self._around_special.split(segment))
            )
        )
        self._remembered[segment] = pre_tokens
        return pre_tokens

    def _cut_plain(self, text: str) -> list[str]:
        if text in self._special:
            return [text]
        normalizer = self._tokenizer.value.normalizer
        pre_tokenizer = self._tokenizer.value.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


def _split_segments(texts: pa.Array) -> Terms:
    """Split texts losslessly wherever ASCII whitespace follows a byte that cannot end a whitespace character."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    content = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    is_boundary = np.ones(len(content) + 1, bool)
    is_boundary[1:-1] = _IS_ASCII_SPACE[content[1:]] & ~_MAY_END_SPACE[content[:-1]]
    is_boundary[bounds - bounds[0]] = True
    segment_offsets = np.flatnonzero(is_boundary) + bounds[0]
    segments = pa.LargeStringArray.from_buffers(
        len(segment_offsets) - 1, pa.py_buffer(segment_offsets), data
    )
    return Terms.encode(segments, np.diff(np.searchsorted(segment_offsets, bounds)))

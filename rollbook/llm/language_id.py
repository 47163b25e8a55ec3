"""Language identification with one unigram model per language over a shared, fixed vocabulary of subword pieces.

A text's likelihood is summed over all its segmentations, so each language may segment it differently. The
piece probabilities are fitted by expectation maximisation (Kudo, ACL 2018). Texts are tokenized into lowercased
runs of letters. No piece spans two runs, so a text's likelihood is the product over its words.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import slice_by_size
from rollbook.llm.documents import (
    iter_chunks,
    is_sampled,
    apply_text_udf,
    resolve_vocabulary_path,
    text_or_empty,
)
from rollbook.llm.lattice import Lattice, build_trie, read_pieces
from rollbook.llm.terms import tokenize_by_character_class
from rollbook.sources.scratch import materialize, release

UNDETERMINED = "und"
# Bounds the size of the broadcast model, which takes 200 kB per language for 50,000 pieces.
MAX_LANGUAGES = 512
_LETTER = r"\p{L}"
_WORD_CHARACTERS = r"\p{L}\p{M}"
# Probability mass that is spread uniformly, so that no piece has zero probability in any language.
_SMOOTHING = 0.01
# The unknown-language model gives every piece this multiple of the probability of a piece unseen in training.
_UNKNOWN_LANGUAGE_ODDS = 4
# Size budget for one lattice: total bytes of its words times the number of languages.
_LATTICE_CELLS = 1 << 18


@dataclass(frozen=True)
class LanguageModels:
    """Fitted unigram models. ``log_probabilities`` has a row per ``trie`` piece and a column per entry of ``languages``.

    An extra final column holds a uniform background model for all languages not seen in training.
    """

    languages: list[str]
    log_priors: np.ndarray
    trie: Broadcast
    log_probabilities: Broadcast

    def prediction(self) -> Column:
        """Return a struct with the most likely language of ``text`` (``lang_pred``) and its posterior (``score``).

        Both consider only the trained languages. ``foreign`` is true if the background model fits better than all of them.
        """
        return apply_text_udf(
            self._predict, "lang_pred string, score double, foreign boolean"
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        is_unknown_language = np.zeros(len(texts), bool)
        if self.languages:
            has_letters = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            log_likelihoods = self._log_likelihoods(texts)[has_letters]
            is_unknown_language[has_letters] = log_likelihoods.argmax(axis=1) == len(
                self.languages
            )
            log_joint = log_likelihoods[:, :-1] + self.log_priors
            labels[has_letters] = np.array(self.languages, object)[
                log_joint.argmax(axis=1)
            ]
            scores[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        fields = {
            "lang_pred": pa.array(labels, pa.string()),
            "score": scores,
            "foreign": is_unknown_language,
        }
        return pa.record_batch(fields).to_struct_array()

    def _log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        words = tokenize_by_character_class(texts, _WORD_CHARACTERS)
        pairs, counts = np.unique(
            words.ids.astype(np.int64) << 32 | words.text_numbers(), return_counts=True
        )
        word_ids = pairs >> 32
        text_indices = pairs & 0xFFFFFFFF
        totals = np.zeros((len(self.languages) + 1, len(texts)))
        for word_slice, lattice in _iter_lattices(
            words.vocabulary, self.trie, len(totals)
        ):
            pair_slice = slice(
                *np.searchsorted(word_ids, [word_slice.start, word_slice.stop])
            )
            for total, word_scores in zip(
                totals, lattice.log_likelihoods(self.log_probabilities.value).T
            ):
                total += np.bincount(
                    text_indices[pair_slice],
                    counts[pair_slice]
                    * word_scores[word_ids[pair_slice] - word_slice.start],
                    len(texts),
                )
        return totals.T


def fit_language_models(
    labelled_docs: DataFrame,
    vocabulary_file: str = "byte_bpe_multi_50k.tiktoken",
    documents_per_language: int = 2_000,
    iterations: int = 4,
) -> LanguageModels:
    """Fit a model on ``text`` for each label in ``lang``, ignoring rows with no label or no letters.

    Languages with more than ``documents_per_language`` rows are deterministically downsampled to about that
    many. Duplicate rows count each time. Raises ValueError if there are more than `MAX_LANGUAGES` labels.
    """
    sc = labelled_docs.sparkSession.sparkContext
    train_docs = labelled_docs.select(
        "doc_id", text_or_empty(), F.col("lang").cast("string")
    )
    train_docs = train_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    )
    doc_counts = dict(
        sorted(train_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} values")

    pieces = read_pieces(resolve_vocabulary_path(vocabulary_file))
    trie = sc.broadcast(build_trie(pieces))
    log_probabilities = np.full(
        (len(pieces), len(doc_counts)), -np.log(len(pieces)), np.float32
    )
    if doc_counts:
        language_id = (
            (F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1)
            .cast("int")
            .alias("language")
        )
        fraction = F.get(
            F.lit([documents_per_language / n_docs for n_docs in doc_counts.values()]),
            language_id,
        )
        word_counts = materialize(
            _count_words(
                train_docs.filter(is_sampled(fraction)).select(language_id, "text")
            )
        )
        for _ in range(iterations):
            log_probabilities = _run_em_step(word_counts, trie, log_probabilities)
        release(word_counts)
    background_model = np.full(
        len(pieces),
        np.log(_UNKNOWN_LANGUAGE_ODDS * _SMOOTHING / len(pieces)),
        np.float32,
    )
    model_broadcast = sc.broadcast(
        np.column_stack([log_probabilities, background_model])
    )
    return LanguageModels(
        list(doc_counts), np.log(list(doc_counts.values())), trie, model_broadcast
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, including duplicates, based only on its full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if no language was
    trained. Ties go to the first language in code point order. No shuffle is required.
    Empty input produces an empty result, and other columns are ignored.
    """
    predictions = docs.select("doc_id", models.prediction().alias("prediction"))
    return predictions.select("doc_id", "prediction.lang_pred", "prediction.score")


def filter_by_language(
    docs: DataFrame,
    models: LanguageModels,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the unchanged rows classified as one of ``languages`` (default: any) with at least ``min_score``.

    Drops texts without letters and those made almost entirely of pieces that no trained language uses, e.g.
    another script. If no language was trained and ``languages`` is None, all rows with a letter are kept.
    """
    if languages is None and not models.languages:
        return docs.filter(text_or_empty().rlike(_LETTER))
    target_languages = list(models.languages if languages is None else languages)
    predictions = docs.select(
        F.struct("*").alias("row"), models.prediction().alias("prediction")
    )
    is_accepted = F.col("prediction.lang_pred").isin(target_languages) & (
        F.col("prediction.score") >= min_score
    )
    return predictions.filter(is_accepted & ~F.col("prediction.foreign")).select(
        "row.*"
    )


def _iter_lattices(
    words: pa.Array, trie: Broadcast, n_languages: int
) -> Iterator[tuple[slice, Lattice]]:
    for word_slice in slice_by_size(
        pc.binary_length(words).to_numpy(), _LATTICE_CELLS // n_languages
    ):
        yield word_slice, Lattice.of(
            words[word_slice].to_numpy(zero_copy_only=False), trie.value
        )


def _count_words(sample: DataFrame) -> DataFrame:
    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = tokenize_by_character_class(chunk["text"], _WORD_CHARACTERS)
            language_ids = np.repeat(
                chunk["language"].to_numpy().astype(np.int64), words.lengths
            )
            pairs, counts = np.unique(
                language_ids << 32 | words.ids, return_counts=True
            )
            word_strings = words.vocabulary.take(pairs & 0xFFFFFFFF)
            yield pa.record_batch(
                {"language": pairs >> 32, "word": word_strings, "count": counts}
            )

    partial_counts = sample.mapInArrow(
        count_partition_words, "language long, word string, count long"
    )
    return partial_counts.groupBy("language", "word").agg(F.sum("count").alias("count"))


def _run_em_step(
    word_counts: DataFrame, trie: Broadcast, log_probabilities: np.ndarray
) -> np.ndarray:
    """Run one expectation maximisation step, collecting at most one row per language and piece to the driver."""
    model_broadcast = word_counts.sparkSession.sparkContext.broadcast(log_probabilities)

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expected_counts = np.zeros(model_broadcast.value.shape)
        for batch in batches:
            for language_id in batch["language"].unique().to_pylist():
                language_batch = batch.filter(pc.equal(batch["language"], language_id))
                for word_slice, lattice in _iter_lattices(
                    language_batch["word"], trie, 1
                ):
                    counts = language_batch["count"][word_slice].to_numpy()
                    expected_counts[:, language_id] += lattice.expected_uses(
                        model_broadcast.value[:, language_id], counts
                    )
        piece_id, language_id = np.nonzero(expected_counts)
        yield pa.record_batch(
            {
                "piece": piece_id,
                "language": language_id,
                "uses": expected_counts[piece_id, language_id],
            }
        )

    partial_counts = word_counts.mapInArrow(
        compute_expected_counts, "piece long, language long, uses double"
    )
    totals = (
        partial_counts.groupBy("piece", "language")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    model_broadcast.destroy()
    expected_counts = np.zeros(log_probabilities.shape)
    expected_counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
        "uses"
    ].to_numpy()
    probabilities = expected_counts / np.maximum(expected_counts.sum(axis=0), 1)
    return np.log(
        (1 - _SMOOTHING) * probabilities + _SMOOTHING / len(expected_counts)
    ).astype(np.float32)

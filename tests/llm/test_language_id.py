"""Test the segmentation lattice against brute-force enumeration, and the language models on held-out text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pytest

from rollbook.llm import queries
from rollbook.llm.language_id import (
    fit_language_models,
    identify_languages,
    filter_by_language,
)
from rollbook.llm.lattice import Lattice, build_trie
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    read_sample_rows,
)
from tests.support import collect_multiset, data_dir, collect_rows

PIECES = [bytes([byte]) for byte in range(256) if byte != 10] + [
    b" a",
    b"ab",
    b"aba",
    b" abab",
    b"bb",
    "é".encode(),
]
WORDS = np.array(["ababa", "b", "abbé", "é"], object)
# Synthetic training sentences.
TRAINING_ROWS = [
    (
        1,
        "the house stands by the river and the children play with their dog in the garden",
        "en",
    ),
    (
        2,
        "das haus steht am fluss und die kinder spielen mit ihrem hund im schönen garten",
        "de",
    ),
    (3, "дом стоит у реки и дети играют со своей собакой в саду", "ru"),
    (4, "this row has no label", None),
    (5, "1234", "numbers"),
]


def enumerate_segmentations(text: bytes) -> Iterator[list[int]]:
    if not text:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if text.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(text[len(piece) :])
            )


def test_likelihoods_and_expected_counts_match_brute_force():
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    word_counts = np.array([3, 1, 2, 5])
    likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for word, count in zip(WORDS, word_counts):
        paths = [
            (path, probabilities[path].prod(axis=0))
            for path in enumerate_segmentations(f" {word}".encode())
        ]
        likelihoods.append(sum(weight for _, weight in paths))
        for path, weight in paths:
            np.add.at(expected_counts, path, count * weight[0] / likelihoods[-1][0])
    lattice = Lattice.of(WORDS, build_trie(PIECES))
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_uses(
        np.log(probabilities[:, 0]), word_counts
    ) == pytest.approx(expected_counts)


def test_held_out_accuracy(spark):
    labels = dict(read_sample_rows("documents", "doc_id", "lang"))
    result = queries.language_predictions(spark, data_dir("sf0.001"))
    assert "Exchange" not in get_executed_plan(result)
    rows = result.collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.95
    )


@pytest.fixture(scope="module")
def models(spark):
    return fit_language_models(documents(spark, TRAINING_ROWS), iterations=2)


def test_returns_prediction_for_every_edge_case_row(spark, models):
    rows = collect_rows(identify_languages(documents(spark, EDGE_CASE_ROWS), models))
    assert models.languages == ["de", "en", "ru"]
    assert Counter(row[0] for row in rows) == Counter(row[0] for row in EDGE_CASE_ROWS)
    assert {row for row in rows if row[1] == "und"} == {
        (doc_id, "und", 0.0) for doc_id in (1, 2, 3, 9, None)
    }
    assert all(1 / 3 <= score <= 1 for _, language, score in rows if language != "und")


def test_prediction_uses_full_text_and_ignores_label(spark, models):
    rows = [
        (1, "the children play " * 300 + "die kinder spielen " * 900, "en"),
        (2, "ДЕТИ ИГРАЮТ!!", "de"),
    ]
    predictions = identify_languages(documents(spark, rows), models).drop("score")
    assert sorted(collect_rows(predictions)) == [(1, "de"), (2, "ru")]


def test_filter_returns_matching_rows_unchanged(spark, models):
    expected = [(1, "the dog", "de"), (1, "the dog", "de"), (None, "their house", None)]
    docs = documents(
        spark, [*expected, (2, "die kinder", "en"), (3, None, "en"), (4, "42", "en")]
    )
    assert collect_multiset(
        filter_by_language(docs, models, ["en"])
    ) == collect_multiset(documents(spark, expected))


def test_filter_rejects_unseen_scripts_despite_full_confidence(spark):
    english_model = fit_language_models(
        documents(spark, TRAINING_ROWS[:1]), iterations=1
    )
    expected = [(1, "the dog in the garden"), (2, "the children call the river ποτάμι")]
    docs = documents(
        spark,
        [
            *expected,
            (3, "τα παιδιά παίζουν στον κήπο"),
            (4, TRAINING_ROWS[2][1]),
            (5, "孩子们在花园里玩"),
        ],
    )
    assert collect_multiset(identify_languages(docs, english_model).drop("doc_id")) == {
        ("en", 1.0): 5
    }
    assert collect_multiset(
        filter_by_language(docs, english_model)
    ) == collect_multiset(documents(spark, expected))


def test_breaks_language_ties_alphabetically(spark):
    docs = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    assert collect_multiset(
        identify_languages(docs, fit_language_models(docs, iterations=1))
    ) == {(1, "a", 0.5): 1, (2, "a", 0.5): 1}


def test_empty_tables(spark, models):
    empty_df = documents(spark, [])
    docs = documents(spark, [(1, "words"), (2, None)])
    assert collect_rows(identify_languages(empty_df, models)) == []
    untrained_models = fit_language_models(empty_df)
    assert sorted(collect_rows(identify_languages(docs, untrained_models))) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
    assert collect_rows(
        filter_by_language(docs, untrained_models).select("doc_id")
    ) == [(1,)]

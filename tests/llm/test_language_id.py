"""Test the forward algorithm against brute force and language identification on held-out documents."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    SYLLABLES_BY_LANGUAGE,
    assert_conflicting_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
)
from waylake.llm import queries
from waylake.llm.language_id import (
    LanguageIdentifier,
    fit_identifier,
    identify_languages,
    filter_by_language_score,
)
from waylake.llm.lattice import PieceMatcher

PIECES = [bytes([byte]) for byte in range(256)] + [
    b"ab",
    b"ba",
    b"aba",
    b" a",
    b" ab",
    b"bb",
]


def enumerate_segmentations(data: bytes) -> list[list[int]]:
    if not data:
        return [[]]
    prefixes = (
        (index, piece) for index, piece in enumerate(PIECES) if data.startswith(piece)
    )
    return [
        [index, *rest]
        for index, piece in prefixes
        for rest in enumerate_segmentations(data[len(piece) :])
    ]


@pytest.fixture(scope="module")
def identifier(odd_docs) -> LanguageIdentifier:
    return fit_identifier(odd_docs, PIECES)


def test_likelihood_equals_sum_over_all_segmentations():
    probs = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), 2)
    model = LanguageIdentifier(("x", "y"), PieceMatcher(PIECES), np.log(probs))
    texts = ["", "a", "ababab", "AB\tba aba", "bbb é abba"]
    paths_per_text = [
        enumerate_segmentations(f" {text}".lower().replace("\t", " ").encode())
        for text in texts
    ]
    expected = [
        [math.log(sum(p[path].prod() for path in paths)) for paths in paths_per_text]
        for p in probs
    ]
    assert model.log_likelihoods(pa.array(texts))[:2] == pytest.approx(
        np.array(expected)
    )


def test_training_pass_weights_piece_counts_by_segmentation_posterior(spark):
    model = fit_identifier(documents(spark, [(1, "abab", "x")]), PIECES, passes=1)
    expected_counts = np.zeros(len(PIECES))
    for path in enumerate_segmentations(b" abab"):
        np.add.at(expected_counts, path, len(PIECES) ** -len(path))
    assert np.exp(model.log_probs[0]) == pytest.approx(
        expected_counts / expected_counts.sum(), rel=2e-4, abs=1e-6
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels = dict(
        queries.read_documents(spark, sample_dir).select("doc_id", "lang").collect()
    )
    predictions = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_small_training_sample_separates_distinct_languages(spark):
    rng = random.Random(2)
    rows = [
        (n, generate_text(rng, 30, lang), lang)
        for n, lang in enumerate([*SYLLABLES_BY_LANGUAGE] * 100)
    ]
    model = fit_identifier(
        documents(spark, rows[:240]), PIECES, sample_docs=10, passes=1
    )
    predictions = identify_languages(documents(spark, rows[240:]), model).collect()
    assert all(row.lang_pred == row.lang and row.score > 0.99 for row in predictions)


def test_returns_prediction_for_every_edge_case_row(identifier, odd_docs):
    predictions = identify_languages(odd_docs, identifier).collect()
    assert len(predictions) == len(edge_case_rows())
    assert_conflicting_columns_preserved(predictions, "score")
    for row in predictions:
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score) == ("und", 0)
        elif row.lang:
            assert row.lang_pred == row.lang and row.score == pytest.approx(1)


def test_filter_drops_non_alphabetic_texts_and_unknown_scripts(spark, identifier):
    texts = [generate_text(random.Random(3), 20), "Это другой язык", "123", "", None]
    filtered_df = filter_by_language_score(
        documents(spark, list(enumerate(texts))), identifier
    )
    assert [row.doc_id for row in filtered_df.collect()] == [0]


def test_breaks_language_ties_alphabetically(spark):
    docs = documents(spark, [(1, "abab aba", "zz"), (2, "abab aba", "aa")])
    predictions = identify_languages(
        docs, fit_identifier(docs, PIECES, passes=0)
    ).collect()
    assert {row.lang_pred for row in predictions} == {"aa"} and all(
        row.score <= 0.5 for row in predictions
    )


def test_untrained_model_predicts_undetermined_and_keeps_texts_with_letters(
    spark, no_docs
):
    untrained = fit_identifier(no_docs, PIECES)
    docs = documents(spark, [(1, "word"), (2, "42")])
    assert {row[-2:] for row in identify_languages(docs, untrained).collect()} == {
        ("und", 0)
    }
    assert [
        row.doc_id for row in filter_by_language_score(docs, untrained).collect()
    ] == [1]
    assert identify_languages(no_docs, untrained).collect() == []

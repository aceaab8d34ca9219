"""Test backoff automaton scores against the smoothing formula applied to raw n-gram counts."""

import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import assert_same_rows
from tests.llm.corpus import ascii_lower, documents, edge_case_rows, split_words
from waylake.llm import queries
from waylake.llm.backoff_automaton import Smoothing
from waylake.llm.lm_scoring import BLOCK_BYTES, SHARD_GRAMS, score_documents

START, END = 0, 1


class ReferenceNgramModel:
    def __init__(self, texts: list[str | None], smoothing: Smoothing):
        self.smoothing = smoothing
        self.counts = Counter()
        self.sightings = Counter()
        for ngram in (ngram for text in texts for ngram in self.grams(text)):
            self.counts.update(ngram[i:] for i in range(len(ngram)))
            self.sightings.update(ngram[i:-1] for i in range(len(ngram)))
        self.types = sum(len(ngram) == 1 for ngram in self.counts)

    def grams(self, text: str | None) -> list[tuple]:
        order = self.smoothing.order
        tokens = [*[START] * (order - 1), *split_words(ascii_lower(text or "")), END]
        return list(zip(*(tokens[i:] for i in range(order))))

    def probability(self, ngram: tuple) -> float:
        context_count = self.sightings[ngram[:-1]]
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (context_count + self.types + 1)
        prior = self.smoothing.prior * max(context_count, 1) ** self.smoothing.growth
        return (self.counts[ngram] + prior * self.probability(ngram[1:])) / (
            context_count + prior
        )

    def scores(self, text: str | None) -> tuple:
        ngrams = self.grams(text)
        return (
            len(ngrams),
            sum(ngram[-1:] in self.counts for ngram in ngrams),
            self.sightings[()],
            math.fsum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams),
            math.fsum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


def expected_scores(
    rows: list, is_training_doc, smoothing: Smoothing = Smoothing()
) -> list[tuple]:
    model = ReferenceNgramModel(
        [row[1] for row in rows if is_training_doc(row[0])], smoothing
    )
    return [(row[0], is_training_doc(row[0]), *model.scores(row[1])) for row in rows]


def repetitive_rows() -> list[tuple]:
    rng = random.Random(1)
    words = ["a", "A", "b", "c", "É", "é", *map(str, range(200))]
    weights = [1 / rank**1.5 for rank in range(1, len(words) + 1)]
    texts = (
        " ".join(rng.choices(words, weights, k=rng.choice([0, 1, 9, 700])))
        for _ in range(60)
    )
    return list(enumerate(texts))


def test_smoothed_probabilities_sum_to_one():
    model = ReferenceNgramModel(
        [text for _, text in repetitive_rows()], Smoothing(order=3)
    )
    tokens = [ngram[0] for ngram in model.counts if len(ngram) == 1] + ["never seen"]
    for context in [(START, START), (START, "a"), ("a", "b"), ("c", "never seen")]:
        assert sum(
            model.probability((*context, token)) for token in tokens
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_across_blocks_and_shards(session_with, order):
    spark = session_with({BLOCK_BYTES.key: 3000, SHARD_GRAMS.key: 2000})
    rows = repetitive_rows()
    smoothing = Smoothing(order, prior=2)
    actual_df = score_documents(
        documents(spark, rows), col("doc_id") % 3 > 0, smoothing
    )
    assert_same_rows(
        actual_df.collect(), expected_scores(rows, lambda n: n % 3 > 0, smoothing)
    )


def test_job_outperforms_unigram_baseline_on_held_out_text(spark, sample_dir):
    actual = queries.language_model_scores(spark, sample_dir).collect()
    docs = queries.read_documents(spark, sample_dir).collect()
    expected = expected_scores(docs, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 != 2)
    assert_same_rows(actual, [(row[0], not row[1], *row[2:]) for row in expected])
    held_out = [row for row in actual if row.held_out]
    assert sum(row.score > row.base_score for row in held_out) > 0.5 * len(held_out)
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_scores_every_edge_case_row(odd_docs):
    actual = score_documents(odd_docs, col("doc_id") % 2 == 0).collect()
    assert_same_rows(
        actual,
        expected_scores(edge_case_rows(), lambda n: n is not None and n % 2 == 0),
    )


def test_empty_training_set_scores_zero_and_empty_input_returns_no_rows(spark, no_docs):
    actual = score_documents(documents(spark, [(1, "two words")]), lit(False)).collect()
    assert_same_rows(actual, [(1, False, 3, 0, 0, 0.0, 0.0)])
    assert score_documents(no_docs, lit(True)).collect() == []

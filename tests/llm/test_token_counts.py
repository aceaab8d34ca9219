"""Test token counts against the Hugging Face Unigram tokenizer, including tied segmentations."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from tests.comparing import assert_same_rows
from waylake.llm import presets, queries
from waylake.llm.token_counts import UnigramCounter, count_tokens


def reference_token_counter(scores: dict[str, float]):
    min_score = min(scores.values())
    byte_fallback = [(f"<0x{byte:02X}>", min_score) for byte in range(256)]
    model = Unigram([("<unk>", min_score), *byte_fallback, *scores.items()], 0, True)
    return lambda text: len(model.tokenize(f" {text}".replace(" ", "▁"))) if text else 0


@pytest.fixture(scope="module")
def scores() -> dict[str, float]:
    return presets.unigram_scores()


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    st.lists(st.text("ab é😀", min_size=1, max_size=30), min_size=1, max_size=8),
)
def test_counts_match_reference_for_vocabularies_with_tied_scores(vocabulary, texts):
    vocabulary = {piece: float(score) for piece, score in vocabulary.items()}
    actual = UnigramCounter(vocabulary).count(pa.array([f" {text}" for text in texts]))
    assert actual.tolist() == list(map(reference_token_counter(vocabulary), texts))


def test_tie_break_prefers_longest_last_piece_over_fewer_tokens():
    vocabulary = {"abc": -2.0, "d": -1.0, "a": -1.0, "b": -1.0, "cd": -1.0}
    assert UnigramCounter(vocabulary).count(pa.array(["abcd"])).tolist() == [3]


def test_counts_match_reference_for_random_unicode(scores):
    rng = random.Random(1)
    pieces = [*scores, " ", "  ", "\n", "\x00", "🦩", "\U0010ffff"]
    texts = ["".join(rng.choices(pieces + pieces[-6:] * 999, k=25)) for _ in range(300)]
    normalised = pa.array([f" {text}".replace("▁", " ") for text in texts])
    assert UnigramCounter(scores).count(normalised).tolist() == list(
        map(reference_token_counter(scores), texts)
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, scores):
    token_count_col = count_tokens("text", scores)
    reference_counter = reference_token_counter(scores)
    actual = odd_docs.select("text", token_count_col).collect()
    assert all(count == reference_counter(text) for text, count in actual)
    assert no_docs.select(token_count_col).collect() == []


def test_job_counts_tokens_for_every_document(spark, sample_dir, scores):
    docs = queries.read_documents(spark, sample_dir).collect()
    reference_counter = reference_token_counter(scores)
    assert_same_rows(
        queries.document_token_counts(spark, sample_dir).collect(),
        [(doc.doc_id, reference_counter(doc.text)) for doc in docs],
    )

"""Test BPE encoding against tiktoken and decoding against Python's built-in UTF-8 decoder."""

import hashlib
import itertools
import random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpus import assert_conflicting_columns_preserved, edge_case_rows
from waylake.llm import queries
from waylake.llm.bpe import ByteLevelBpe, encode_documents
from waylake.llm.bpe_split import SPLIT_PATTERN, PatternSplitter
from waylake.llm.bpe_transducer import MergeTable, Transducer
from waylake.llm.tokenizer_files import read_ranks, tokenizer_file
from waylake.llm.utf8_stream import Utf8StreamDecoder

# Boundary values for the byte ranges allowed in well-formed UTF-8.
UTF8_BOUNDARY_BYTES = b"a\x80\x8f\x90\x9f\xa0\xbf\xc1\xc2\xe0\xe1\xed\xf0\xf4\xf5"

hypothesis_settings = settings(
    max_examples=500, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def tokenizer(ranks) -> ByteLevelBpe:
    return ByteLevelBpe(ranks)


@pytest.fixture(scope="module")
def splitter() -> PatternSplitter:
    return PatternSplitter()


@hypothesis_settings
@given(
    st.lists(
        st.text("'''   strevmldS\n\t\u00a0\x1c1²é\u0301.😀") | st.text(), min_size=1
    )
)
def test_splitter_matches_regex(splitter, texts):
    splits = splitter.split(pa.array(texts))
    matches = [match.decode() for match in splits.distinct.take(splits.ids).to_pylist()]
    matches_by_text = [
        matches[start:stop] for start, stop in itertools.pairwise(splits.offsets)
    ]
    assert matches_by_text == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_transducer_matches_tiktoken_with_cache_eviction(name):
    ranks = read_ranks(tokenizer_file(name))
    rng = random.Random(1)
    reference = tiktoken.Encoding(
        name, pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
    )
    tokens = [token.decode(errors="ignore") for token in ranks]
    transducer = Transducer(MergeTable(ranks), max_arcs=1000)
    for alphabet in (tokens, "ab", "=-", "0", ". ", "éa漢"):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(150)
        ]
        ids, offsets = transducer.encode(pa.array(texts))
        actual = [
            ids[start:stop].tolist() for start, stop in itertools.pairwise(offsets)
        ]
        assert actual == [reference.encode_ordinary(text) for text in texts]


def test_transducer_arc_count_is_bounded_for_long_repetitive_input(ranks, public_bpe):
    transducer = Transducer(MergeTable(ranks))
    ids, _ = transducer.encode(pa.array(["=" * 5000]))
    assert ids.tolist() == public_bpe.encode_ordinary("=" * 5000)
    assert transducer.arc_count < 300


def test_merge_table_rejects_unreachable_tokens():
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    with pytest.raises(ValueError, match="abc"):
        MergeTable({**single_bytes, b"abc": 256})


@hypothesis_settings
@given(st.lists(st.lists(st.sampled_from(UTF8_BOUNDARY_BYTES))))
def test_streaming_decode_matches_one_shot_decode(chunks):
    decoder = Utf8StreamDecoder()
    chunks = list(map(bytes, chunks))
    text = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert text == b"".join(chunks).decode(errors="replace")


def test_decode_stream_emits_each_character_on_its_final_token(tokenizer, ranks):
    ids = [ranks[bytes([byte])] for byte in "a😀é".encode()]
    parts = tokenizer.decode_stream([token] for token in ids[:-1])
    assert list(parts) == ["a", "", "", "", "😀", "", "\ufffd"]


def test_edge_case_rows_round_trip(odd_docs, no_docs, tokenizer, public_bpe):
    one_pass_df = encode_documents(odd_docs, tokenizer, decode=True)
    encoded_df = encode_documents(odd_docs, tokenizer)
    two_pass_df = encoded_df.withColumn("decoded", tokenizer.decode("token_ids"))
    rows = one_pass_df.unionByName(two_pass_df).collect()
    assert len(rows) == 2 * len(edge_case_rows())
    assert_conflicting_columns_preserved(rows, "n_tokens")
    for row in rows:
        assert row.token_ids == public_bpe.encode_ordinary(row.text or "")
        assert (row.n_tokens, row.decoded) == (len(row.token_ids), row.text or "")
    assert encode_documents(no_docs, tokenizer).collect() == []


def test_null_or_unknown_ids_decode_as_replacement_characters(spark, tokenizer, ranks):
    rows = [(None,), ([],), ([ranks[b"a"], None, -1, 50_256, ranks[b"\xc3"]],)]
    decoded_df = spark.createDataFrame(rows, "ids array<int>").select(
        tokenizer.decode("ids")
    )
    assert [row[0] for row in decoded_df.collect()] == ["", "", "a" + "\ufffd" * 4]


def test_round_trip_job_hashes_token_ids_and_decoded_text(
    spark, sample_dir, public_bpe
):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc in queries.read_documents(spark, sample_dir).collect():
        ids = public_bpe.encode_ordinary(doc.text)
        expected.append(
            (doc.doc_id, len(ids), digest(" ".join(map(str, ids))), digest(doc.text))
        )
    assert_same_rows(queries.token_round_trip(spark, sample_dir).collect(), expected)

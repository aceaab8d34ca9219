"""Test fingerprint arithmetic and how well fingerprint similarity estimates paragraph overlap."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, avg, lit

from tests.llm.corpus import documents
from waylake.llm.fingerprints import (
    LANES,
    sum_fingerprints,
    delete,
    fingerprint,
    add_fingerprints,
    likeness,
    to_hex,
)


def of(text: str | None):
    return fingerprint(lit(text).cast("string"))


def test_fingerprint_depends_on_paragraph_content_and_count_but_not_order(spark):
    texts = ["a\nb\nb", "b\na\n\nb\n", "a\nb", "a\nb\nB", "a b b", "", None]
    digests = spark.range(1).select(*(to_hex(of(text)) for text in texts)).first()
    assert digests[0] == digests[1] and len(set(digests[1:6])) == 5
    assert digests[5] == digests[6] == "0" * 8 * LANES
    assert all(re.fullmatch(f"[0-9a-f]{{{8 * LANES}}}", digest) for digest in digests)


def test_fingerprint_supports_incremental_inserts_and_deletes(spark):
    updated = delete(
        add_fingerprints(of("one\ntwo\nthree"), of("four\ntwo")), of("one")
    )
    assert spark.range(1).select(updated == of("two\nthree\ntwo\nfour")).first()[0]


def test_lanes_wrap_around_on_overflow(spark):
    max_ints, ones = (array_repeat(lit(value), LANES) for value in (2**31 - 1, 1))
    wrapped = add_fingerprints(max_ints, ones)
    actual = (
        spark.range(1).select(wrapped, delete(wrapped, ones), to_hex(wrapped)).first()
    )
    assert actual == ([-(2**31)] * LANES, [2**31 - 1] * LANES, "80000000" * LANES)


def test_fingerprint_sum_matches_fingerprint_of_combined_paragraphs(spark):
    docs = documents(spark, [(1, "a\nb"), (2, None), (3, "c\na")])
    fingerprints_df = docs.select(fingerprint("text").alias("print")).repartition(2)
    assert fingerprints_df.agg(sum_fingerprints("print") == of("a\na\nb\nc")).first()[0]


def test_similarity_estimates_paragraph_overlap(spark):
    rng, rows = random.Random(1), []
    for n_shared in [0, 5, 10, 15, 20] * 40:
        lines = [str(rng.random()) for _ in range(40)]
        rows.append(
            (
                n_shared / 20,
                "\n".join(lines[:20]),
                "\n".join(lines[20 - n_shared :][:20]),
            )
        )
    pairs_df = spark.createDataFrame(rows, "share double, a string, b string")
    scores_df = pairs_df.select(
        "share", likeness(fingerprint("a"), fingerprint("b")).alias("likeness")
    )
    summary = (
        scores_df.groupBy("share")
        .agg(*(f("likeness") for f in (avg, F.min, F.max)))
        .collect()
    )
    for overlap, mean_score, min_score, max_score in summary:
        assert mean_score == pytest.approx(overlap, abs=0.06)
        assert max(0, overlap - 0.3) <= min_score <= max_score <= min(1, overlap + 0.3)
        assert (min_score == 1) == (overlap == 1)


def test_edge_case_fingerprints_match_iff_texts_match(odd_docs, no_docs, capsys):
    fingerprint_col = fingerprint("text")
    fingerprints_df = odd_docs.select(
        "text", to_hex(fingerprint_col), likeness(fingerprint_col, fingerprint_col)
    )
    rows = {
        (text or "", digest, score) for text, digest, score in fingerprints_df.collect()
    }
    assert len(rows) == len({row[0] for row in rows}) == len({row[1] for row in rows})
    assert {row[2] for row in rows} == {1}
    assert no_docs.select(fingerprint_col).collect() == []
    fingerprints_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)

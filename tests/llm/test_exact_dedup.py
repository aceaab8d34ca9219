"""Test sort-based deduplication against a pure-Python group-by reference."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_rows,
)
from waylake.llm import exact_dedup
from waylake.llm.exact_dedup import (
    drop_exact_duplicates,
    duplicate_groups,
    without_case_and_spacing,
)
from waylake.settings import BROADCAST_BYTES


def expected_duplicate_groups(rows: list[tuple], choose=min) -> list[tuple]:
    ids_by_text, result = defaultdict(list), []
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        keep_index = ids.index(keep_id)
        result += [
            (member_id, keep_id, len(ids), i == keep_index, digest)
            for i, member_id in enumerate(ids)
        ]
    return result


@pytest.fixture(scope="module")
def finely_divided(session_with):
    """Return a session configured so duplicate groups span partitions and Arrow batches."""
    return session_with(
        {
            "spark.sql.shuffle.partitions": 17,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )


def duplicate_heavy_rows() -> list[tuple]:
    rng = random.Random(1)
    prefix = "the same long opening " * 3
    texts = [
        prefix + str(rng.choice([0, rng.randrange(40), rng.random()]))
        for _ in range(900)
    ]
    return list(zip(rng.sample(range(5000), 900), texts))


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_merges_duplicate_groups_across_partitions(finely_divided, keep, choose):
    groups_df = duplicate_groups(
        documents(finely_divided, duplicate_heavy_rows()), keep
    )
    assert_same_rows(
        groups_df.collect(), expected_duplicate_groups(duplicate_heavy_rows(), choose)
    )


def test_hash_collisions_do_not_merge_distinct_texts(finely_divided, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda *_: lit(0).cast("long"))
    groups_df = duplicate_groups(documents(finely_divided, duplicate_heavy_rows()))
    assert_same_rows(
        groups_df.collect(), expected_duplicate_groups(duplicate_heavy_rows())
    )


def test_deduplicates_on_normalised_text_and_preserves_original(spark):
    docs = documents(spark, [(1, " Two\tWords\n"), (2, "two words"), (3, "twowords")])
    deduped_df = drop_exact_duplicates(docs, normalise=without_case_and_spacing)
    assert_same_rows(
        [row[:2] for row in deduped_df.collect()],
        [(1, " Two\tWords\n"), (3, "twowords")],
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert_same_rows(
        duplicate_groups(odd_docs, "largest").collect(),
        expected_duplicate_groups(edge_case_rows(), max),
    )
    assert (
        duplicate_groups(no_docs).collect()
        == drop_exact_duplicates(no_docs).collect()
        == []
    )


@pytest.mark.parametrize("broadcast_bytes", [0, BROADCAST_BYTES.default])
def test_dedup_keeps_one_complete_row_per_text(session_with, odd_docs, broadcast_bytes):
    conf = {
        BROADCAST_BYTES.key: broadcast_bytes,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    deduped_df = drop_exact_duplicates(
        session_with(conf).read.parquet(*odd_docs.inputFiles())
    )
    rows = deduped_df.collect()
    assert deduped_df.dtypes == odd_docs.dtypes and {row[:5] for row in rows} <= set(
        edge_case_rows()
    )
    assert_conflicting_columns_preserved(rows)
    assert_same_rows(
        [
            (row.doc_id, hashlib.sha256((row.text or "").encode()).hexdigest())
            for row in rows
        ],
        [
            (doc_id, digest)
            for doc_id, _, _, is_kept, digest in expected_duplicate_groups(
                edge_case_rows()
            )
            if is_kept
        ],
    )

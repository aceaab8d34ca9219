"""Test that every pipeline stage takes effect and handles edge-case rows and empty input."""

import random
from collections import Counter

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, public_bpe):
    rng = random.Random(2)
    text = generate_text(rng, 300, "el")
    duplicate_rows = [
        (200, text, "el", "s0"),
        (201, text, "el", "s0"),
        (202, replace_random_words(rng, text, 2)),
    ]
    docs = with_conflicting_columns(documents(spark, edge_case_rows() + duplicate_rows))
    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        outputs[name] = docs.collect()
        assert_conflicting_columns_preserved(outputs[name], "n_tokens")

    # Documents 104 and 107 have letters but no language, so the filter may keep or drop them.
    ids = {
        name: Counter(row.doc_id for row in rows if row.doc_id not in (104, 107))
        for name, rows in outputs.items()
    }
    input_ids = Counter(row[0] for row in edge_case_rows() + duplicate_rows)
    assert input_ids - ids["language_id"] == Counter(
        [100, 101, 102, 103, 104, 107, None, None]
    )
    assert ids["language_id"] - ids["exact_dedup"] == Counter(
        [108, -(2**63), None, 110, 110, 200]
    )
    assert ids["exact_dedup"] - ids["near_dedup"] == Counter([106, 202])
    row_counts = Counter(row[:5] for row in outputs["mix_sources"])
    assert set(row_counts.values()) == {1, 2} and row_counts.keys() <= {
        r[:5] for r in outputs["near_dedup"]
    }
    assert_same_rows(
        [(row.doc_id, row.token_ids, row.round_trip) for row in outputs["byte_bpe"]],
        [
            (row.doc_id, public_bpe.encode_ordinary(row.text), True)
            for row in outputs["mix_sources"]
        ],
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.collect() == [] and "token_ids" in result_df.columns

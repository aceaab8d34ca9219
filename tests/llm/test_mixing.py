"""Test mixture targets against a reference allocation and verify systematic sampling guarantees."""

import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_rows,
    split_words,
)
from waylake.llm import presets, queries
from waylake.llm.mixing import Mixture, mix, named_weights, plan_mix


def allocate_budget(sizes: dict, weights: dict, budget: float, repeats: int) -> dict:
    """Allocate the budget by weight, redistributing any excess over a source's cap."""
    targets, remaining = {}, budget * sum(sizes.values())
    while active_weights := {
        source: weights[source] for source in sizes if source not in targets
    }:
        shares = {
            s: remaining * weight / (sum(active_weights.values()) or 1)
            for s, weight in active_weights.items()
        }
        capped = {
            s: repeats * sizes[s]
            for s in active_weights
            if shares[s] > repeats * sizes[s]
        }
        targets |= capped or shares
        remaining -= sum(capped.values())
    return targets


def assert_systematic_sampling(
    plan: list, weights: dict | None = None, budget=1.5, repeats=2
) -> None:
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sorted_sources = sorted(rows_by_source, key=lambda source: (source is None, source))
    weights = weights or {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in allocate_budget(sizes, weights, budget, repeats).items():
        rows, rate = rows_by_source[source], target / (sizes[source] or 1)
        assert {row.source_size for row in rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in rows)
        assert {row.copies for row in rows} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 1
        sampled_size = sum(row["size"] * row.copies for row in rows)
        assert abs(sampled_size - target) <= max(row["size"] for row in rows)


def skewed_rows() -> list[tuple]:
    """Build skewed data where half the rows share one source and a third share one text."""
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["B", "a", "ａ", "😀", "", None]
    sizes = (
        rng.choice([7, rng.randrange(50), int(rng.paretovariate(1.2))])
        for _ in range(3000)
    )
    return [(n, "w " * size, None, rng.choice(sources)) for n, size in enumerate(sizes)]


def test_job_meets_source_targets(spark, sample_dir):
    plan = queries.source_mix_plan(spark, sample_dir).collect()
    docs = queries.read_documents(spark, sample_dir).collect()
    assert_same_rows(
        [row[:2] for row in plan], [(d.doc_id, len(split_words(d.text))) for d in docs]
    )
    assert all(row.taken == row["size"] * row.copies for row in plan)
    assert_systematic_sampling(plan)


def test_sample_depends_on_seed_but_not_partitioning(spark, session_with):
    rows = skewed_rows()
    mixture = presets.training_mixture()
    plan = plan_mix(documents(spark, rows), mixture).collect()
    assert_systematic_sampling(plan)
    reordered_df = documents(
        session_with({"spark.sql.shuffle.partitions": 3}), rows[::-1]
    )
    assert_same_rows(plan_mix(reordered_df, mixture).collect(), plan)
    assert sorted(
        plan_mix(reordered_df, Mixture(mixture.weight, 1.5, seed=1)).collect()
    ) != sorted(plan)


@pytest.mark.parametrize("budget", [0.3, 1.2, 9])
def test_named_weights_with_budgets_below_and_above_all_caps(spark, budget):
    weights = {"hot": 1, "a": 20, "B": 2.5, "absent": 4}
    mixture = Mixture(named_weights(weights), budget, max_repeats=3)
    plan = plan_mix(documents(spark, skewed_rows()), mixture).collect()
    assert_systematic_sampling(plan, defaultdict(int, weights), budget, repeats=3)


def test_supports_custom_size_column(spark):
    docs = documents(
        spark, [(n, "a", None, "s", size) for n, size in enumerate([10, None, -4], 1)]
    )
    plan = plan_mix(docs, Mixture(lit(1)), size=col("n_chars"))
    assert_same_rows(
        plan.collect(), [(n, "s", 10 * (n == 1), 10, 10.0, 1) for n in (1, 2, 3)]
    )


def test_edge_case_rows_are_planned_and_replicated_unchanged(odd_docs, no_docs):
    mixture = presets.training_mixture()
    plan = plan_mix(odd_docs, mixture).collect()
    mixed_df = mix(odd_docs, mixture)
    expected_sizes = [
        (row[0], row[3], len(split_words(row[1]))) for row in edge_case_rows()
    ]
    assert_same_rows([row[:3] for row in plan], expected_sizes)
    assert_systematic_sampling(plan)
    rows = mixed_df.collect()
    assert mixed_df.dtypes == odd_docs.dtypes and {row[:5] for row in rows} <= set(
        edge_case_rows()
    )
    assert_conflicting_columns_preserved(rows)
    assert_same_rows(
        [(row.doc_id, row.source) for row in rows],
        [r[:2] for r in plan for _ in range(r.copies)],
    )
    assert plan_mix(no_docs, mixture).collect() == mix(no_docs, mixture).collect() == []


def test_texts_are_shuffled_once(session_with, odd_docs, capsys):
    spark = session_with({"spark.sql.autoBroadcastJoinThreshold": -1})
    mix(spark.read.parquet(*odd_docs.inputFiles()), presets.training_mixture()).explain(
        "formatted"
    )
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput \[\d+\]: \[.*\brow#", capsys.readouterr().out
            )
        )
        == 1
    )

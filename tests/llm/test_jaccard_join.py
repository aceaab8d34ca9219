"""Test the similarity join against a brute-force reference and verify its pruning guarantees."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
    split_words,
)
from waylake.llm import jaccard_join
from waylake.llm.jaccard_join import (
    SLICE_NODES,
    drop_near_duplicates,
    similarity_classes,
)
from waylake.llm.minhash import SimilarityConfig


def expected_similarity_classes(
    rows: list[tuple], shingle_size: int = 5, threshold: float = 0.8
) -> list[tuple]:
    words = [split_words((row[1] or "").lower()) for row in rows]
    shingles = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(1, len(w) - shingle_size + 1))
        }
        for w in words
    ]
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(rows)), 2)
        if (overlap := len(shingles[a] & shingles[b]))
        / (len(shingles[a]) + len(shingles[b]) - overlap)
        >= threshold
    ]
    degree = Counter(itertools.chain(*edges))
    members = defaultdict(list)
    component = brute_force.components(range(len(rows)), edges)
    for i, row in enumerate(rows):
        members[component[i]].append(row[0])
    return [
        (row[0], min({*ids} - {None}, default=None), degree[i], len(ids))
        for i, row in enumerate(rows)
        for ids in [members[component[i]]]
    ]


def near_duplicate_rows() -> list[tuple]:
    """Build rows with borderline near-duplicates, a similarity chain, exact duplicates and a shared passage."""
    rng = random.Random(1)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    words = generate_text(rng, 400).split()
    texts = [
        replace_random_words(rng, original, rng.randint(1, 4)) for _ in range(120)
    ] + [original] * 40
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        f"{generate_text(rng, rng.randrange(5, 60))} {passage}" for _ in range(80)
    ]
    texts += [
        original.upper().replace(" ", "\t "),
        "one two",
        "One  two",
        "one two three",
    ]
    boundary_words = generate_text(rng, 104, "el").split()
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:84]),
        " ".join(boundary_words[21:]),
    ]
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


@pytest.mark.parametrize("slice_nodes", [SLICE_NODES.default, 16])
def test_degrees_and_classes_match_brute_force(session_with, slice_nodes):
    arrow_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}
    spark = session_with({SLICE_NODES.key: slice_nodes, **arrow_conf})
    rows = near_duplicate_rows()
    expected = expected_similarity_classes(rows)
    # The last three texts form one pair at exactly 0.8 similarity and one at 0.79.
    assert [row[2] for row in expected[-3:]] == [1, 1, 0]
    assert_same_rows(similarity_classes(documents(spark, rows)).collect(), expected)


def test_dedup_finds_classes_connected_only_across_distant_slices(session_with):
    spark = session_with({SLICE_NODES.key: 2})
    rows = near_duplicate_rows()
    deduplicated = drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        {row[1] for row in expected_similarity_classes(rows)}
    )


def test_dedup_compares_small_fraction_of_pairs_in_large_cluster(
    session_with, monkeypatch
):
    spark = session_with({SLICE_NODES.key: 10})
    rng = random.Random(2)
    original = generate_text(rng, 200)
    verified_dfs = []
    verify = jaccard_join._verified
    rows = [(n, f"{original} copy{n}") for n in range(600)]

    def verify_spy(*args):
        verified_dfs.append(verify(*args))
        return verified_dfs[-1]

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    assert [
        row.doc_id for row in drop_near_duplicates(documents(spark, rows)).collect()
    ] == [0]
    total_degree = sum(row.links for df in verified_dfs for row in df.collect())
    assert total_degree < 0.1 * 600 * 599


def test_supports_custom_shingle_size_threshold_and_column_names(spark):
    rows = [(f"id {doc_id}", text) for doc_id, text in near_duplicate_rows()]
    docs = spark.createDataFrame(rows, "name string, body string")
    actual_df = similarity_classes(
        docs, SimilarityConfig(shingle_words=2, threshold=0.5), "name", "body"
    )
    assert_same_rows(actual_df.collect(), expected_similarity_classes(rows, 2, 0.5))


def test_assigns_class_to_every_edge_case_row(odd_docs):
    assert_same_rows(
        similarity_classes(odd_docs).collect(),
        expected_similarity_classes(edge_case_rows()),
    )


def test_dedup_keeps_one_unmodified_row_per_class(odd_docs):
    deduplicated = drop_near_duplicates(odd_docs).collect()
    assert_conflicting_columns_preserved(deduplicated)
    assert {row[:5] for row in deduplicated} <= set(edge_case_rows())
    class_counts = Counter()
    for _, class_id, _, size in expected_similarity_classes(edge_case_rows()):
        class_counts[class_id] += 1 / size
    assert Counter(row.doc_id for row in deduplicated) == pytest.approx(class_counts)


def test_empty_input_returns_no_classes(no_docs):
    assert similarity_classes(no_docs).collect() == []


@pytest.mark.parametrize(("common", "least", "most"), [(160, 1, 1), (80, 0, 0.01)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    common, least, most
):
    config = SimilarityConfig()
    unions = np.random.default_rng(1).integers(0, 2**63, (2000, 200))
    size = (200 + common) // 2
    sets = [
        subset
        for union in unions.astype(np.uint64)
        for subset in (union[:size], union[-size:])
    ]
    signatures = config.signatures(sets)
    pairs = np.arange(4000).reshape(-1, 2).T
    match_rates = (signatures[pairs[0]] == signatures[pairs[1]]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(common / 200, abs=0.01)
    assert least <= config.prune(signatures, pairs).shape[1] / 2000 <= most
    bands = config.band_values(signatures)
    assert (bands[pairs[0]] == bands[pairs[1]]).any(axis=1).mean() >= least


def test_posterior_matches_integrated_likelihood():
    match_probs = np.linspace(0, 1, 200_001)
    likelihood = match_probs**22 * (1 - match_probs) ** 10
    expected = likelihood[match_probs >= 0.8 + 0.2 / 256].sum() / likelihood.sum()
    assert SimilarityConfig().posterior(22, 32) == pytest.approx(expected, rel=1e-3)

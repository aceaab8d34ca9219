"""Test line deduplication against a pure Python reference implementation."""

import random
from collections import defaultdict

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    ascii_lower,
    assert_conflicting_columns_preserved,
    documents,
    edge_case_rows,
)
from waylake.llm.line_dedup import drop_repeated_lines


def expected_deduplicated_rows(
    rows: list[tuple], min_documents=2, min_chars=10, keep_first=True
) -> list[tuple]:
    def normalise(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    docs = [(row[0] is None, row[0], row[1] or "") for row in rows]
    docs_by_line = defaultdict(set)
    for doc in docs:
        for line in doc[2].split("\n"):
            docs_by_line[normalise(line)].add(doc)

    def should_keep(line: str, doc: tuple) -> bool:
        is_exempt = (
            len(normalise(line)) < min_chars
            or len(docs_by_line[normalise(line)]) < min_documents
        )
        return is_exempt or (keep_first and doc == min(docs_by_line[normalise(line)]))

    result = []
    for doc in docs:
        lines = doc[2].split("\n")
        retained_lines = [line for line in lines if should_keep(line, doc)]
        result.append(
            (
                doc[1],
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


def outcome(rows: list) -> list[tuple]:
    return [(row.doc_id, row.text, row.n_lines, row.n_dropped) for row in rows]


def test_matches_hand_computed_example(spark):
    rows = [
        (1, "ten chars!\nnine char\nten chars!\nÉcole privée"),
        (2, " TEN CHARS!\r\nnine char\nécole privée\nten chars!\n"),
        (3, "only in this one\nonly in this one"),
        (4, "ten chars!"),
    ]
    assert_same_rows(
        outcome(drop_repeated_lines(documents(spark, rows)).collect()),
        [
            (*rows[0], 4, 0),
            (2, "nine char\nécole privée\n", 5, 2),
            (*rows[2], 2, 0),
            (4, "", 1, 1),
        ],
    )


@pytest.mark.parametrize(
    "options", [{}, {"min_documents": 4, "min_chars": 3, "keep_first": False}]
)
def test_handles_skewed_line_frequencies(spark, options):
    rng = random.Random(1)

    def generate_line() -> str:
        text = rng.choice(
            ["All rights reserved", f"Line number {rng.randrange(400)}", "😀" * 9, ""]
        )
        return rng.choice([text, text.upper(), f"\t{text} "])

    rows = [
        (n, "\n".join(generate_line() for _ in range(rng.randrange(12))))
        for n in range(500)
    ]
    actual = drop_repeated_lines(documents(spark, rows), **options).collect()
    assert_same_rows(outcome(actual), expected_deduplicated_rows(rows, **options))


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    actual = drop_repeated_lines(odd_docs).collect()
    assert_same_rows(outcome(actual), expected_deduplicated_rows(edge_case_rows()))
    assert_conflicting_columns_preserved(actual, "n_lines")
    assert drop_repeated_lines(no_docs).collect() == []

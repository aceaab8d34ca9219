"""Test the corpus jobs expressible in plain SQL against their SQL definitions."""

import duckdb
import pytest

from tests.comparing import assert_same_rows
from waylake.definitions import build_definition_sql
from waylake.llm import queries


@pytest.mark.parametrize(
    "name", ["url_verdicts", "repeated_line_removal", "exact_duplicate_groups"]
)
def test_job_matches_sql_definition(spark, sample_dir, name):
    db = duckdb.connect()
    for table in ("documents", "pages"):
        db.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    actual = getattr(queries, name)(spark, sample_dir)
    expected = db.sql(build_definition_sql(name))
    assert actual.columns == expected.columns
    assert_same_rows(actual.collect(), expected.fetchall())

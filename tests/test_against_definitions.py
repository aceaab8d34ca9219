"""Test that every job with a SQL definition returns the same result as that SQL."""

from tests.comparing import checks_jobs
from waylake.catalog import all_queries
from waylake.definitions import list_definitions


@checks_jobs(*(name for name in all_queries() if name in list_definitions()))
def test_result_matches_sql_definition(query, result, sql):
    sql.assert_matches(query, result)

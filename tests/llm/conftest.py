"""Shared DataFrame and tokenizer fixtures for the corpus tests."""

import pytest
import tiktoken
from pyspark.sql import DataFrame

from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns
from waylake.llm.bpe_split import SPLIT_PATTERN
from waylake.llm.tokenizer_files import read_ranks, tokenizer_file


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory) -> DataFrame:
    """Return edge-case documents with extra columns that collide with operator column names."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    with_conflicting_columns(documents(spark, edge_case_rows())).coalesce(
        3
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark, tmp_path_factory) -> DataFrame:
    path = str(tmp_path_factory.mktemp("none") / "documents.parquet")
    documents(spark, []).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    return read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="session")
def public_bpe(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

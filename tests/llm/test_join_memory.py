"""Test that the similarity join does not implicitly broadcast data that grows with the corpus."""

import re

from tests.watching import frames_written, plan_of
from waylake.llm import jaccard_join


def near_duplicate_docs(spark):
    words = " ".join(f"word{n}" for n in range(60))
    return spark.createDataFrame(
        [(n, f"{words} {n}") for n in range(4)], ["doc_id", "text"]
    )


def test_near_dedup_does_not_broadcast_bucket_members(spark):
    with frames_written(spark) as written_dfs:
        deduplicated = jaccard_join.drop_near_duplicates(
            near_duplicate_docs(spark)
        ).collect()
    join_strategies = re.findall(
        r"(\w+Join) \[bucket#", "".join(map(plan_of, written_dfs))
    )
    assert set(join_strategies) == {"SortMergeJoin"}
    assert [row.doc_id for row in deduplicated] == [0]


def test_similarity_join_does_not_broadcast_buckets_or_texts(spark):
    with frames_written(spark) as written_dfs:
        actual = jaccard_join.similarity_classes(near_duplicate_docs(spark)).collect()
    plans = "".join(map(plan_of, written_dfs))
    assert set(re.findall(r"(\w+Join) \[(?:bucket|key)#.*Inner", plans)) == {
        "SortMergeJoin"
    }
    assert sorted(actual) == [(n, 0, 3, 4) for n in range(4)]

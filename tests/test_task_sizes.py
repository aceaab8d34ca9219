"""Test that task count scales with row count, regardless of the session's shuffle partitions."""

import re

from tests.watching import plan_of
from waylake.plans.fleet.vehicles import build_model_history
from waylake.settings import TASK_ROWS


def partition_counts(df) -> list[int]:
    return [
        int(n)
        for n in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan_of(df))
    ]


def test_model_history_uses_one_shuffle_sized_by_row_count(session_with):
    spark = session_with({TASK_ROWS.key: 10})
    fixes = spark.range(200).selectExpr(
        "string(id % 50) AS vehicle_id",
        "timestamp_seconds(id) AS event_time",
        "'trip' AS trip_id",
        "0 AS progress_pct",
        "if(id < 100, 'Van', 'Truck') AS model",
    )
    versions = build_model_history(fixes)
    assert partition_counts(versions) == [20]
    assert [row.fixes for row in versions.collect()] == [2] * 100

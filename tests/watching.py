"""Test helpers for inspecting a job's physical plans, writes and task counts."""

import contextlib
import io
import uuid
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession


def plan_of(rows: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        rows.explain()
    return buffer.getvalue()


@contextlib.contextmanager
def frames_written(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written within the context, including intermediate tables."""
    df_class, written_dfs = type(spark.range(0)), []
    original_write = df_class.write.fget

    def record_write(rows: DataFrame):
        written_dfs.append(rows)
        return original_write(rows)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(record_write))
        yield written_dfs


def count_position_table_scans(dfs: list[DataFrame]) -> int:
    lines = (line for df in dfs for line in plan_of(df).splitlines())
    return sum("FileScan" in line and "/data]" in line for line in lines)


@contextlib.contextmanager
def tasks_per_stage(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the task count of each stage run in the context."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    task_counts = []
    sc.setJobGroup(group_id, "watched")
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    for job_id in tracker.getJobIdsForGroup(group_id):
        task_counts += [
            tracker.getStageInfo(n).numTasks
            for n in tracker.getJobInfo(job_id).stageIds
        ]

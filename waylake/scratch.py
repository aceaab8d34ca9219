"""Intermediate tables stored in a shared cluster directory so they survive executor loss.

The directory is set by ``spark.checkpoint.dir``. Each application writes to its own subdirectory,
which a retention policy can delete once the application has finished.
"""

import atexit
import contextlib
import functools
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextvars import ContextVar
from pathlib import Path
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from waylake.files import remove_folder

# Cleanup stack of the current thread's innermost ``scratch_scope``, if any.
_scope: ContextVar[contextlib.ExitStack | None] = ContextVar(
    "scratch_scope", default=None
)

# Maps each DataFrame returned by ``materialize`` to its storage path.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@functools.cache
def _get_local_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="waylake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return Path(temp_dir).as_uri()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_folder()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/waylake-{app_id}/{prefix}-{uuid.uuid4().hex}"


@contextlib.contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the tables that ``materialize`` wrote within this context.

    Streaming jobs wrap each micro-batch in this so that intermediate tables do not accumulate.
    """
    with contextlib.ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back to truncate its lineage and get size statistics."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    if cleanup := _scope.get():
        cleanup.callback(remove_folder, spark, path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _folders[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame | None) -> None:
    """Delete the files backing DataFrames returned by ``materialize``; ignore other arguments.

    Iterative jobs call this on an iteration's tables once the next iteration is materialized.
    """
    for df in dfs:
        if df in _folders:
            remove_folder(df.sparkSession, _folders.pop(df))


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and return it with the values of the aggregates in ``metrics``."""
    materialized_df = materialize(df)
    agg_exprs = (metric.alias(name) for name, metric in metrics.items())
    return materialized_df, materialized_df.agg(*agg_exprs).first().asDict()


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count."""
    materialized_df = materialize(df)
    return materialized_df, materialized_df.count()

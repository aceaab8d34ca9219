"""Small DataFrame helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, from_json, inline, lit, struct

from waylake.settings import TASK_ROWS

# Above this many shuffle partitions, Spark tracks an average size instead of individual sizes.
_TRACKED_PARTITIONS = 2000

_AQE_COALESCE_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return (
        spark.range(1)
        .select(from_json(lit("{}"), schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a pushdown barrier, so each is evaluated once per row.

    Predicate pushdown inlines projected expressions into the filter, re-evaluating them for every
    reference. Spark does not push down filters on a generator's output.
    """
    computed = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(computed)))


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return the minimum row per key, ordered by ``values``. Uses map-side aggregation."""
    return (
        df.groupBy(*keys)
        .agg(F.min(struct(*values)).alias("_row"))
        .select(*keys, "_row.*")
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, ordered by ``values``. Uses map-side aggregation."""
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*values)).alias("_row"))
        .select(*keys, "_row.*")
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for a stage that is compute-heavy relative to its input size.

    The explicit partition count prevents AQE from coalescing small partitions.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated ``row_count``."""
    spark = df.sparkSession
    return df.repartition(
        max(shuffle_partitions(spark), row_count // TASK_ROWS.get(spark)), *keys
    )


def repartition_for_write(df: DataFrame, key: str) -> DataFrame:
    """Rebalance for a write partitioned by ``key``, with one task per value unless it is skewed.

    Rebalancing splits an oversized partition across all its key values, and each split writes one
    file per value. To avoid this, start with many small partitions that AQE can coalesce instead.
    """
    spark = df.sparkSession
    can_coalesce = all(
        spark.conf.get(setting).lower() == "true" for setting in _AQE_COALESCE_KEYS
    )
    num_partitions = max(
        shuffle_partitions(spark), _TRACKED_PARTITIONS if can_coalesce else 1
    )
    return df.hint("rebalance", num_partitions, key)

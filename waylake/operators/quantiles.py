"""Exact quantiles for groups of any size. Spark's ``percentile`` holds a group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from waylake.operators.ordering import Ordering
from waylake.scratch import materialize


def ranked_values(
    df: DataFrame, by: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct value, with its rank range in the sorted group.

    ``copies`` is the value's row count, ``last_rank`` is the 1-based rank of its last row, and
    ``group_size`` is the group's row count. ``extra_aggs`` are additional aggregates per value.
    Group the result by ``by`` and aggregate with ``value_at_rank`` or ``quantile``. Values must
    not be null.
    """
    value_counts = materialize(
        df.groupBy(*by, value_col).agg(count("*").alias("copies"), *extra_aggs)
    )
    ordering = Ordering.of(value_counts, by, [value_col])
    return ordering.total(
        ordering.running_sum(value_counts, last_rank="copies"), "group_size", "copies"
    )


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate ``ranked_values`` to the value at a 1-based rank."""
    return F.min(when(col("last_rank") >= rank, col(value_col)))


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate ``ranked_values`` to a quantile, interpolating linearly between adjacent values."""
    position = (col("group_size") - 1) * probability
    lower = value_at_rank(value_col, floor(position) + 1)
    upper = value_at_rank(value_col, ceil(position) + 1)
    return lower + (upper - lower) * F.max(position - floor(position))

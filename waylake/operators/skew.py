"""Joins for skewed data, where one key may account for much of the input or the work.

Adaptive query execution splits a join's partitions by size in bytes, which suits lookups. It misses
a moderately sized bucket whose rows all have to be compared, and it does not apply to grouped
Python functions at all, so those cases are salted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from waylake.operators.frames import spread
from waylake.scratch import materialize_with_count

# Rows sampled per salt bucket to detect hot keys. The estimate only affects partitioning.
_SAMPLES_PER_SALT = 20


def skew_join(
    df: DataFrame, agg_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregate back to rows whose join key may be skewed.

    Spark splits a skewed partition only if both sides come directly from a shuffle, and an aggregate
    on the join key needs none. Rebalancing the aggregate, which is the small side, adds one.
    """
    return df.join(
        agg_df.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


@dataclass(frozen=True, eq=False)
class SaltedPair:
    """Two DataFrames co-partitioned by ``keys``, with any hot keys salted."""

    divided: DataFrame
    repeated: DataFrame
    keys: list[str]

    def join(self) -> DataFrame:
        return self.divided.join(self.repeated, self.keys).drop("_share")

    def cogroup(self) -> PandasCogroupedOps:
        return self.divided.groupBy(*self.keys).cogroup(
            self.repeated.groupBy(*self.keys)
        )


def _find_hot_keys(
    df: DataFrame, keys: list[str], category: Column, rows_per_salt: int
) -> DataFrame:
    """Return hot keys, with salt bucket counts for their most common category and for the rest."""
    fraction = min(1.0, _SAMPLES_PER_SALT / rows_per_salt)
    return (
        df.sample(fraction, seed=0)
        .groupBy(*keys, category.alias("_kind"))
        .agg((count("*") / (fraction * rows_per_salt)).alias("shares"))
        .groupBy(*keys)
        .agg(
            expr("max_by(_kind, struct(shares, _kind)) AS _main"),
            expr("ceil(max(shares)) AS _main_shares"),
            expr("floor(sum(shares) - max(shares)) + 1 AS _other_shares"),
        )
        .where("_main_shares + _other_shares > 2")
    )


def salt_hot_keys(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    on: Sequence[str],
    rows_per_salt: int,
    unlike: tuple[str, str] | None = None,
    salt_by: Sequence[str] = (),
) -> SaltedPair:
    """Salt both sides of a join or cogroup so that each hot key is spread over many tasks.

    Each key's rows in ``skewed_df``, which should be distinct and cheap to read twice, are hashed
    into salt buckets of about ``rows_per_salt``. Its rows in ``replicated_df`` are copied to every
    bucket. Rows with equal values in the ``salt_by`` columns stay together.

    ``unlike`` names one column per side whose values differ in the pairs of interest. A hot key's
    most common value then gets dedicated buckets, which replicated rows with that value skip.
    """
    keys = list(on)
    category, replicated_category = map(col, unlike) if unlike else (lit(0), lit(1))
    hot_keys, num_hot_keys = materialize_with_count(
        _find_hot_keys(skewed_df, keys, category, rows_per_salt)
    )
    if num_hot_keys:
        row_hash = xxhash64(*(salt_by or skewed_df.columns))
        num_other_salts = coalesce("_other_shares", lit(1))
        main_salt = when(
            category == col("_main"), num_other_salts + pmod(row_hash, "_main_shares")
        )
        num_main_salts = when(
            replicated_category != col("_main"), col("_main_shares")
        ).otherwise(0)
        skewed_df = skewed_df.join(hot_keys, keys, "left").select(
            *skewed_df.columns,
            main_salt.otherwise(pmod(row_hash, num_other_salts)).alias("_share")
        )
        replicated_df = replicated_df.join(hot_keys, keys, "left").select(
            *replicated_df.columns,
            explode(sequence(lit(0), num_other_salts + num_main_salts - 1)).alias(
                "_share"
            )
        )
        keys.append("_share")
    return SaltedPair(spread(skewed_df, *keys), spread(replicated_df, *keys), keys)

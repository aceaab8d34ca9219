"""Mixing sources to target weights by systematic sampling.

Each source's documents are sorted by size and assigned consecutive intervals whose length is their
expected number of copies. The intervals are shifted by one random offset, and a document is emitted
once for every integer in its interval. Its copy count is therefore the expected value rounded up or
down, and a source's sampled size differs from the target by at most its largest document's size.
"""

import itertools
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    create_map,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    xxhash64,
)

from waylake.llm.documents import document_key, packed, word_count
from waylake.operators.frames import shuffle_partitions
from waylake.scratch import materialize

# Prefix sums use exact decimals so that rounding errors cannot add or drop a copy in a huge source.
_RANK = "decimal(16)"
_COPIES = "decimal(20, 12)"
_DIGITS = 12


def cyclic_weights(*weights: float) -> Column:
    """Assign ``weights`` to the sources round-robin, in code point order with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(lit([float(weight) for weight in weights]), source_index % len(weights))


def named_weights(weights: Mapping[str, float], default_weight: float = 0.0) -> Column:
    """Look up weights by source name, using ``default_weight`` for unlisted and null sources."""
    weight_map = create_map(*map(lit, itertools.chain(*weights.items()))).cast(
        "map<string, double>"
    )
    return coalesce(try_element_at(weight_map, "source"), lit(float(default_weight)))


@dataclass(frozen=True, eq=False)
class Mixture:
    """An allocation of ``budget`` times the corpus size across sources, in proportion to weight.

    ``weight`` is an expression over ``source``. Each target is capped at ``max_repeats`` times the
    source's size, and the excess is redistributed by weight until no cap is exceeded. A source with
    a null or non-positive weight gets a target of 0.
    """

    weight: Column
    budget: float = 1.0
    max_repeats: int = 2
    seed: int = 0

    def targets(self, sources_df: DataFrame) -> DataFrame:
        """Add ``target`` to a DataFrame that has one row per ``source``, with ``source_size``."""
        sources_df = sources_df.withColumns(
            {
                "weight": greatest(self.weight.cast("double"), lit(0.0)),
                "cap": col("source_size").cast("double") * self.max_repeats,
            }
        )
        # Water-filling: sources reach their caps in this order. Treating only a row's predecessors
        # as capped gives a lower bound on the size per unit of weight; the largest bound is exact.
        cap_window = Window.orderBy(
            try_divide("cap", "weight").asc_nulls_last(), "source"
        )
        capped_size = F.sum("cap").over(
            cap_window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("cap")
        remaining_weight = F.sum("weight").over(
            cap_window.rowsBetween(0, Window.unboundedFollowing)
        )
        global_window = Window.partitionBy()
        budget = F.sum("source_size").over(global_window) * float(self.budget)
        allocation = F.max("per_weight").over(global_window) * col("weight")
        return (
            sources_df.withColumn(
                "per_weight", try_divide(budget - capped_size, remaining_weight)
            )
            .withColumn("target", least("cap", coalesce(allocation, lit(0.0))))
            .drop("weight", "cap", "per_weight")
        )


def _count_preceding_rows(partition_cols: list[str], order_col: str) -> Column:
    return F.sum("rows").over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    ) - col("rows")


def _cell_plan(counts_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each cell's source size, source target and row offset within the source.

    The prefix sum uses two levels, so window partitions are bounded by a source's number of
    distinct document sizes.
    """
    counts_df = counts_df.select("cell", "cell.*", "rows")
    sizes_df = counts_df.groupBy("origin", "size").agg(F.sum("rows").alias("rows"))
    sources_df = counts_df.groupBy("origin").agg(
        expr("sum(size * rows) AS source_size")
    )
    sources_df = mixture.targets(sources_df.withColumn("source", col("origin.source")))
    sizes_df = sizes_df.select(
        "origin", "size", _count_preceding_rows(["origin"], "size").alias("smaller")
    )
    return (
        counts_df.join(sizes_df.join(sources_df, "origin"), ["origin", "size"])
        .withColumn(
            "before", col("smaller") + _count_preceding_rows(["origin", "size"], "part")
        )
        .select("cell", "source_size", "target", "before")
    )


def _with_copies(
    docs: DataFrame,
    mixture: Mixture,
    size: Column | None,
    id_col: str,
    text_col: str,
    source_col: str,
) -> DataFrame:
    """Return the packed rows with ``cell``, ``source_size``, ``target`` and ``copies`` added."""
    size = word_count(text_col) if size is None else greatest(size.cast("long"), lit(0))
    key = document_key(id_col, text_col)
    sort_hash = shiftrightunsigned(xxhash64(key, lit(mixture.seed)), 32)
    # Documents of equal size are ordered by ``sort_hash``. Bucketing by hash range distributes a
    # group of duplicate texts across all tasks without changing any document's rank.
    bucket = shiftright(sort_hash * shuffle_partitions(docs.sparkSession), 32)
    source_key = struct(col(source_col).alias("source"))
    cell = struct(source_key.alias("origin"), size.alias("size"), bucket.alias("part"))
    packed_df = packed(docs, cell=cell, draw=sort_hash, key=key)
    counts_df = materialize(packed_df.groupBy("cell").agg(count("*").alias("rows")))
    plan_df = _cell_plan(counts_df, mixture)
    # Cast to the exact type of the materialised key so that the join and window share one shuffle.
    packed_df = packed_df.withColumn(
        "cell", col("cell").cast(counts_df.schema["cell"].dataType)
    )

    rank_in_cell = row_number().over(Window.partitionBy("cell").orderBy("draw", "key"))
    packed_df = packed_df.join(plan_df, "cell").withColumn(
        "rank", (col("before") + rank_in_cell).cast(_RANK)
    )
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0)).cast(
        _COPIES
    )
    random_offset = pmod(xxhash64("cell.origin", lit(mixture.seed)), lit(10**_DIGITS))
    interval_end = col("rank") * expected_copies + (random_offset / 10**_DIGITS).cast(
        _COPIES
    )
    interval_end = interval_end.cast(f"decimal(36, {_DIGITS})")
    return packed_df.withColumn(
        "copies",
        (floor(interval_end) - floor(interval_end - expected_copies)).cast("int"),
    )


def plan_mix(
    docs: DataFrame,
    mixture: Mixture,
    size: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each row's id, source, ``size``, ``source_size``, ``target`` and ``copies``.

    ``size`` defaults to the word count; a null text or a null or negative size counts as 0. Null is
    treated as a regular source, and a source of size 0 produces no copies. Documents of equal size
    are ordered by a seeded hash, and each occurrence of a duplicate row is sampled separately.
    The result does not depend on how the input is partitioned.
    """
    copies_df = _with_copies(docs, mixture, size, id_col, text_col, source_col)
    id_and_source = col("key.id").alias(id_col), col("cell.origin.source").alias(
        source_col
    )
    return copies_df.select(
        *id_and_source, "cell.size", "source_size", "target", "copies"
    )


def mix(
    docs: DataFrame,
    mixture: Mixture,
    size: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each row unchanged, repeated by the ``copies`` count that ``plan_mix`` assigns it."""
    copies_df = _with_copies(docs, mixture, size, id_col, text_col, source_col)
    return copies_df.select(inline(array_repeat("row", col("copies"))))

"""Find one near-duplicate for each set, without enumerating all similar pairs.

A cheap first pass handles large clusters of near-duplicates: each set is compared with the lowest
and highest id in its MinHash buckets. Sets that remain unmatched get an exact search by prefix
filtering (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008),
so a match is found whenever one exists.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    explode,
    expr,
    monotonically_increasing_id,
    size,
)

from waylake.operators.frames import max_row_per_key
from waylake.operators.skew import skew_join
from waylake.scratch import materialize

_BANDS, _HASHES_PER_BAND = 4, 6

# Keeps floating-point error from tightening a bound that is exact in real numbers.
_EPSILON = 1e-9


def find_similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Return each set's ``id``, ``size``, a matching ``partner`` and their Jaccard ``similarity``.

    ``members`` has rows of ``id`` and ``item``, duplicates allowed. It is read twice, and each set
    must fit in one row. Partner and similarity are null if no other set reaches the threshold.
    """
    sets = materialize(_encode_sets(members))
    lsh_matches = materialize(
        _select_best_matches(_lsh_candidate_pairs(sets), sets, threshold)
    )
    unmatched = sets.join(lsh_matches, "id", "left_anti")
    prefix_matches = _select_best_matches(
        _prefix_candidate_pairs(unmatched, sets, threshold), sets, threshold
    )
    return sets.select("id", "size").join(
        lsh_matches.unionByName(prefix_matches), "id", "left"
    )


def _encode_sets(members: DataFrame) -> DataFrame:
    """Return one row per set: its ``size``, ``buckets``, and ``items`` as ids, rarest first."""
    vocabulary = (
        members.groupBy("item").count().withColumn("no", monotonically_increasing_id())
    )
    buckets = array(*map(_minhash_bucket, range(_BANDS))).alias("buckets")
    return (
        members.join(materialize(vocabulary), "item")
        .groupBy("id")
        .agg(
            expr(
                "array_distinct(sort_array(collect_list(struct(count, no))).no) AS items"
            )
        )
        .withColumn("size", size("items").cast("long"))
        .join(members.groupBy("id").agg(buckets), "id")
    )


def _minhash_bucket(band: int) -> Column:
    minhashes = (
        f"min(xxhash64({band}, {hash_index}, item))"
        for hash_index in range(_HASHES_PER_BAND)
    )
    return expr(f"xxhash64({', '.join(minhashes)})")


def _lsh_candidate_pairs(sets: DataFrame) -> DataFrame:
    entries = sets.select("id", explode("buckets").alias("bucket"))
    id_bounds = entries.groupBy("bucket").agg(
        array(F.min("id"), F.max("id")).alias("ends")
    )
    return skew_join(entries, id_bounds, "bucket").select(
        "id", explode("ends").alias("partner")
    )


def _prefix_candidate_pairs(
    query_sets: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return pairs that share a prefix item with enough items remaining to reach the threshold."""

    def explode_prefixes(df: DataFrame) -> DataFrame:
        prefix_length = f"size - ceil({threshold - _EPSILON} * size) + 1"
        prefix_items = df.selectExpr(
            "id", "size", f"posexplode(slice(items, 1, int({prefix_length})))"
        )
        return prefix_items.selectExpr(
            "col AS item", "id", "size", "size - pos AS rest"
        )

    min_overlap = f"{threshold / (1 + threshold) - _EPSILON}D * (size + partner_size)"
    return (
        explode_prefixes(query_sets)
        .join(
            explode_prefixes(sets).toDF(
                "item", "partner", "partner_size", "partner_rest"
            ),
            "item",
        )
        .where(f"least(rest, partner_rest) >= {min_overlap}")
        .select("id", "partner")
    )


def _select_best_matches(
    pairs: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Score candidate pairs exactly, and keep each set's best match if it reaches the threshold."""
    set_items = sets.select("id", "size", "items")
    scored = (
        pairs.where("id != partner")
        .distinct()
        .join(set_items.toDF("partner", "partner_size", "partner_items"), "partner")
        .join(set_items, "id")
        .withColumn("shared", size(array_intersect("items", "partner_items")))
        .withColumn("similarity", expr("shared / (size + partner_size - shared)"))
    )
    best_matches = max_row_per_key(scored, ["id"], ["similarity", "partner"])
    return best_matches.where(col("similarity") >= threshold).select(
        "id", "partner", "similarity"
    )

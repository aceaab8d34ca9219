"""Test that splitting hot keys does not change the results of windows, quantiles or salted joins."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, collect_list, desc, lag, lead, row_number

from tests.comparing import assert_same_rows
from waylake.operators.ordering import Ordering
from waylake.operators.quantiles import quantile, ranked_values
from waylake.operators.skew import skew_join, salt_hot_keys
from waylake.settings import SLICE_ROWS


@pytest.fixture(scope="module")
def rows(session_with):
    """Return a skewed DataFrame: a third of the rows share one key and a third have a null key."""
    return (
        session_with({SLICE_ROWS.key: 100})
        .range(6000)
        .selectExpr(
            "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key",
            "concat(element_at(array('é', '😀', 'z', '￮'), int(id % 4 + 1)), id % 7) AS word",
            "TIMESTAMP_NTZ '0001-01-01' + id * INTERVAL '0.000317' SECOND AS time",
            "if(id % 5 = 0, NULL, pmod(hash(id), 1000)) AS value",
        )
    )


@pytest.mark.parametrize("by", [["key"], []])
@pytest.mark.parametrize("descending", [False, True])
def test_sliced_windows_match_native_windows(rows, by, descending):
    ordering = Ordering.of(rows, by, ["word", "time"])
    assert ordering.has_hot_keys
    ordering = ordering.reversed() if descending else ordering
    methods = ("lag", "lead", "running_sum", "running_max", "max_before", "min_before")
    sliced = ordering.number(rows, "number")
    for method in methods:
        sliced = getattr(ordering, method)(sliced, **{method: "value"})

    window = Window.partitionBy(*by).orderBy(
        *map(desc if descending else asc, ["word", "time"])
    )
    expected = rows.select(
        "*",
        row_number().over(window),
        *(function("value").over(window) for function in (lag, lead, F.sum, F.max)),
        *(
            function("value").over(window.rowsBetween(Window.unboundedPreceding, -1))
            for function in (F.max, F.min)
        ),
    )
    assert_same_rows(
        sliced.select(*rows.columns, "number", *methods).collect(), expected.collect()
    )


def test_only_hot_keys_are_sliced_and_slice_size_is_bounded(rows):
    slices = (
        rows.groupBy("key", Ordering.of(rows, ["key"], ["time"]).slice_no.alias("no"))
        .count()
        .collect()
    )
    assert {row.key for row in slices if row.no is not None} == {"hot", None}
    assert max(row["count"] for row in slices) < 700


def test_non_hot_keys_are_not_materialized_and_shuffle_once_across_chained_calls(
    rows, capsys
):
    ordering = Ordering.of(rows, ["key"], ["time"])
    chained = ordering.number(
        ordering.lead(ordering.lag(rows, a="value"), b="a").where("b > 0"), "number"
    )
    assert (
        rows.sparkSession.read.parquet(*chained.inputFiles())
        .where("key != 'hot'")
        .isEmpty()
    )
    chained.explain()
    plan = capsys.readouterr().out
    assert plan.count("Range (") == 1
    assert plan.partition("Range (")[0].count("Exchange") == 1


def test_quantiles_are_exact_for_hot_keys(rows):
    rows = rows.dropna()
    actual = (
        ranked_values(rows, ["key"], "value")
        .groupBy("key")
        .agg(quantile("value", 0.5), quantile("value", 0.9))
    )
    groups = rows.groupBy("key").agg(collect_list("value")).collect()
    assert_same_rows(
        actual.collect(),
        [(key, *np.quantile(values, [0.5, 0.9]).tolist()) for key, values in groups],
    )


def test_salting_keeps_unequal_pairs_and_prunes_most_equal_pairs(spark):
    left = spark.range(1500).selectExpr(
        "id", "if(id < 1000, -1, id % 100) AS key", "if(id % 20 > 0, 0, id) AS kind"
    )
    right = left.toDF("other_id", "key", "other_kind")
    salted = salt_hot_keys(left, right, ["key"], 50, unlike=("kind", "other_kind"))
    pairs = salted.join()
    all_pairs = left.join(right, "key")

    assert_same_rows(
        *(df.where("kind != other_kind").collect() for df in (pairs, all_pairs))
    )
    assert (
        salted.divided.groupBy(*salted.keys).count().agg(F.max("count")).first()[0]
        < 100
    )
    assert pairs.count() < all_pairs.count() / 5


def test_skew_join_with_aggregate_lets_aqe_split_hot_key(session_with, capsys):
    spark = session_with(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 90_000, 1, 8).selectExpr("id", "if(id % 9 > 0, -1, id) AS key")
    key_counts = df.groupBy("key").count()

    def is_skew_optimized(joined) -> bool:
        joined.collect()
        joined.explain()
        return "skew=true" in capsys.readouterr().out

    assert is_skew_optimized(skew_join(df, key_counts, "key"))
    assert not is_skew_optimized(df.join(key_counts, "key"))

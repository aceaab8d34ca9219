"""Skew-tolerant window functions that stay parallel when one key has a large share of the rows.

A plain window sorts each key in one task. ``Ordering`` first takes a small sample, and uses plain
windows for all keys that are not hot in it. The sampled rows of a hot key are range boundaries that
split it into consecutive slices. Each slice is windowed independently, and one summary row per
slice carries state to the next. The sample only affects partitioning: results are exact.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    from_json,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    rand,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from waylake.functions import ColumnOrName, as_column
from waylake.operators.frames import shuffle_partitions, repartition_by_row_count
from waylake.scratch import materialize
from waylake.settings import SLICE_ROWS

# Maximum sample size, which also caps the range boundaries and the broadcast slice summaries.
MAX_RANGE_BOUNDARIES = 20_000

# A key is hot if it would fill a shuffle partition by itself and is sampled at least this often.
_HOT_KEY_THRESHOLD = 4

_Values = dict[str, ColumnOrName]


def sample_for_boundaries(df: DataFrame) -> DataFrame:
    """Sample about one row per slice of ``df``."""
    return df.sample(1 / SLICE_ROWS.get(df.sparkSession), seed=0)


def _bisect_right(boundaries: Column, count: int, value: Column) -> Column:
    """Binary search for how many of the ``count`` sorted ``boundaries`` are at most ``value``."""
    strides = lit([1 << bit for bit in reversed(range(count.bit_length()))])

    def advance(position: Column, stride: Column) -> Column:
        can_advance = try_element_at(boundaries, position + stride) <= value
        return when(can_advance, position + stride).otherwise(position)

    return F.aggregate(strides, lit(0), advance)


def _null_safe_add(a: Column, b: Column) -> Column:
    return coalesce(a + b, a, b)


@dataclass(frozen=True, eq=False)
class Ordering:
    """A window partitioned by ``by`` and sorted by ``order``, which must be unique within a key.

    An ordering can be reused for any DataFrame with these columns and a similar distribution, such
    as filtered or enriched versions of the one it was sampled from. Successive calls share one
    shuffle and one sort. To allow this, results include the slice number as an extra column if
    there are hot keys, so finish by selecting the columns that you need.
    """

    by: tuple[str, ...]
    order: tuple[str, ...]
    slice_no: Column | None = None
    descending: bool = False

    @classmethod
    def of(cls, df: DataFrame, by: Sequence[str], order: Sequence[str]) -> "Ordering":
        """Build an ordering by sampling ``df``, which takes one scan and no shuffle."""
        return cls.from_sample(sample_for_boundaries(df.select(*by, *order)), by, order)

    @classmethod
    def from_sample(
        cls, sample: DataFrame, by: Sequence[str], order: Sequence[str]
    ) -> "Ordering":
        """Build an ordering from ``sample_for_boundaries``, which can run before costly parsing."""
        key_hash = xxhash64(lit(0), *by)
        sort_key = struct(*by, *order)
        encoded = sample.select(key_hash, to_json(sort_key), rand(0)).toDF(
            "key", "cut", "lot"
        )
        sample_rows = encoded.orderBy("lot").take(MAX_RANGE_BOUNDARIES)
        threshold = max(
            _HOT_KEY_THRESHOLD,
            len(sample_rows) / shuffle_partitions(sample.sparkSession),
        )
        hot_keys = {
            key
            for key, count in Counter(row.key for row in sample_rows).items()
            if count >= threshold
        }
        if not hot_keys:
            return cls(tuple(by), tuple(order))
        json_boundaries = sorted(
            {row.cut for row in sample_rows if row.key in hot_keys}
        )
        boundaries_type = ArrayType(sample.select(*by, *order).schema)
        boundaries = sort_array(
            from_json(lit(f"[{','.join(json_boundaries)}]"), boundaries_type)
        )
        slice_no = when(
            key_hash.isin(sorted(hot_keys)),
            _bisect_right(boundaries, len(json_boundaries), sort_key),
        )
        return cls(tuple(by), tuple(order), slice_no)

    @property
    def has_hot_keys(self) -> bool:
        return self.slice_no is not None

    def reversed(self) -> "Ordering":
        """Return this ordering with the sort direction reversed."""
        return replace(self, descending=not self.descending)

    def spread(self, df: DataFrame, row_count: int) -> DataFrame:
        """Repartition about ``row_count`` rows into tasks of bounded size for subsequent calls."""
        if not self.has_hot_keys:
            return repartition_by_row_count(df, row_count, *self.by)
        df = df.withColumn(self._slice, self.slice_no)
        cold_df = repartition_by_row_count(
            df.where(isnull(self._slice)), row_count, *self.by
        )
        return self._reunited(cold_df, df.where(isnotnull(self._slice)))

    def lag(self, df: DataFrame, **values: ColumnOrName) -> DataFrame:
        """Add the values of the key's previous row, or null for its first row."""
        return self._neighbour(df, values, F.lag, min_by if self.descending else max_by)

    def lead(self, df: DataFrame, **values: ColumnOrName) -> DataFrame:
        """Add the values of the key's next row, or null for its last row."""
        return self._neighbour(
            df, values, F.lead, max_by if self.descending else min_by
        )

    def number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the 1-based row number within each key, as a bigint."""
        return self.running_sum(df, **{output_col: lit(1)})

    def number_runs(
        self, df: DataFrame, output_col: str, continues_run: Column
    ) -> DataFrame:
        """Number runs of rows from 1. A row starts a new run unless ``continues_run`` is true."""
        return self.running_sum(df, **{output_col: when(continues_run, 0).otherwise(1)})

    def running_sum(self, df: DataFrame, **values: ColumnOrName) -> DataFrame:
        """Add cumulative sums per key, including the current row."""
        return self._running(df, values, F.sum, _null_safe_add, Window.currentRow)

    def running_max(self, df: DataFrame, **values: ColumnOrName) -> DataFrame:
        """Add cumulative maxima per key, including the current row and ignoring nulls."""
        return self._running(df, values, F.max, greatest, Window.currentRow)

    def max_before(self, df: DataFrame, **values: ColumnOrName) -> DataFrame:
        """Add the maximum non-null values over the key's preceding rows."""
        return self._running(df, values, F.max, greatest, -1)

    def min_before(self, df: DataFrame, **values: ColumnOrName) -> DataFrame:
        """Add the minimum non-null values over the key's preceding rows."""
        return self._running(df, values, F.min, least, -1)

    def total(self, df: DataFrame, output_col: str, value: ColumnOrName) -> DataFrame:
        """Add the sum over all of the key's rows."""
        full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)

        def apply_plain(df: DataFrame, window: WindowSpec) -> DataFrame:
            return df.withColumn(
                output_col, F.sum(value).over(window.rowsBetween(*full_frame))
            )

        def apply_sliced(df: DataFrame, window: WindowSpec) -> DataFrame:
            key_total = F.sum("_summary").over(
                self._across_slices().rowsBetween(*full_frame)
            )
            return self._with_carry(df, F.sum(value), key_total).withColumn(
                output_col, col("_carry")
            )

        return self._windowed(df, apply_plain, apply_sliced)

    def _neighbour(
        self, df: DataFrame, values: _Values, shift: Callable, boundary_agg: Callable
    ) -> DataFrame:
        def apply_plain(df: DataFrame, window: WindowSpec) -> DataFrame:
            return df.withColumns(
                {name: shift(v).over(window) for name, v in values.items()}
            )

        def apply_sliced(df: DataFrame, window: WindowSpec) -> DataFrame:
            value_struct = struct(
                *(as_column(value).alias(name) for name, value in values.items())
            )
            boundary_row = boundary_agg(value_struct, struct(*self.order))
            df = self._with_carry(
                df, boundary_row, shift("_summary").over(self._across_slices())
            )
            df = df.withColumn(
                "_carry", coalesce(shift(value_struct).over(window), "_carry")
            )
            return df.withColumns({name: col("_carry")[name] for name in values})

        return self._windowed(df, apply_plain, apply_sliced)

    def _running(
        self,
        df: DataFrame,
        values: _Values,
        aggregate: Callable,
        merge: Callable,
        frame_end: int,
    ) -> DataFrame:
        def accumulate(
            value: ColumnOrName, window: WindowSpec, end: int = frame_end
        ) -> Column:
            return aggregate(value).over(
                window.rowsBetween(Window.unboundedPreceding, end)
            )

        def apply_plain(df: DataFrame, window: WindowSpec) -> DataFrame:
            return df.withColumns(
                {name: accumulate(value, window) for name, value in values.items()}
            )

        def apply_sliced(df: DataFrame, window: WindowSpec) -> DataFrame:
            summary_window = self._across_slices()
            summary = struct(
                *(aggregate(value).alias(name) for name, value in values.items())
            )
            carry = struct(
                *(
                    accumulate(f"_summary.{n}", summary_window, -1).alias(n)
                    for n in values
                )
            )
            merged = {
                n: merge(accumulate(v, window), col("_carry")[n])
                for n, v in values.items()
            }
            return self._with_carry(df, summary, carry).withColumns(merged)

        return self._windowed(df, apply_plain, apply_sliced)

    def _windowed(
        self, df: DataFrame, apply_plain: Callable, apply_sliced: Callable
    ) -> DataFrame:
        """Materialize hot keys and window them per slice; use a plain window for all other keys.

        The slice number is a literal null on one side of the union and never null on the other, so
        in a subsequent call Spark prunes the side that cannot match and preserves the partitioning.
        """
        key_window = self._window(self.by, self.order)
        if not self.has_hot_keys:
            return apply_plain(df, key_window)
        if self._slice not in df.columns:
            df = df.withColumn(self._slice, self.slice_no)
        cold_df = apply_plain(df.where(isnull(self._slice)), key_window)
        hot_df = materialize(df.where(isnotnull(self._slice)))
        hot_df = apply_sliced(
            hot_df, self._window([*self.by, self._slice], self.order)
        ).drop("_carry")
        return self._reunited(cold_df, hot_df)

    def _reunited(self, cold_df: DataFrame, hot_df: DataFrame) -> DataFrame:
        return cold_df.withColumn(self._slice, lit(None).cast("int")).unionByName(
            hot_df.fillna(0, [self._slice])
        )

    def _with_carry(self, df: DataFrame, summary: Column, carry: Column) -> DataFrame:
        """Compute each slice's ``_carry`` from the slice summaries and join it back to the rows."""
        carry_df = (
            df.groupBy(*self.by, self._slice)
            .agg(summary.alias("_summary"))
            .select(struct(*self.by, self._slice).alias("_to"), carry.alias("_carry"))
        )
        conditions = [
            f"{self._slice} = _to.{self._slice}",
            *(f"{key} <=> _to.{key}" for key in self.by),
        ]
        return df.join(
            broadcast(carry_df), expr(" AND ".join(conditions)), "left"
        ).drop("_to")

    @property
    def _slice(self) -> str:
        return "_".join(("_slice", *self.by, *self.order))

    def _across_slices(self) -> WindowSpec:
        return self._window(self.by, [self._slice])

    def _window(self, by: Sequence[str], order: Sequence[str]) -> WindowSpec:
        direction = desc if self.descending else asc
        return Window.partitionBy(*by).orderBy(*map(direction, order))

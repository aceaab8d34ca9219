"""Exact nearest neighbours on the sphere, with no distance limit, for batch and streaming.

The index divides the globe into cells, finer where targets are dense, and stores with each cell the
few targets that can be nearest to some point in it. A lookup is then a stateless join on the cell
and a minimum over a short array, all in the JVM. The query rows are not shuffled if the index is
small enough to broadcast, and are shuffled once otherwise.
"""

import functools
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, NumericType, StructType

from waylake.functions.geo import (
    EARTH_RADIUS_KM,
    PLACE,
    Point,
    distance_km,
    haversine_sql,
)
from waylake.functions.text import finite_or_null, to_number
from waylake.operators import cube_grid
from waylake.operators.cube_grid import COARSEST, FINEST, LEVEL_BIT
from waylake.operators.frames import with_pushdown_barrier
from waylake.operators.skew import skew_join
from waylake.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from waylake.settings import BLOCK_ROWS, BROADCAST_BYTES

# Refinement holds many copies of each target in memory, so its block size is reduced by this factor.
_BLOCK_DIVISOR = 5

# Size of one cell id in a broadcast hash table.
_ID_BYTES = 64


def _refine_block(
    block: pa.Table, count: int, tie_break: Sequence[str], slack_km: float
) -> pa.Table:
    """Subdivide one block of a cell's candidates into finer cells with fewer candidates each.

    A block that holds all of its cell's candidates is refined fully. A partial block is subdivided
    once, and the child cells stay open so they can be merged with those of the other blocks.
    """
    cell = block["cell"][0].as_py()
    is_complete = block["shares"][0].as_py() == 1
    targets = pa.Table.from_struct_array(block["target"])
    targets = targets.sort_by([(name, "ascending") for name in tie_break])
    duplicate_index = (
        targets.select(["lat", "lon"]).to_pandas().groupby(["lat", "lon"]).cumcount()
    )
    targets = targets.filter(pa.array(duplicate_index < count))
    vectors = cube_grid.unit_vectors(
        targets["lat"].to_numpy(), targets["lon"].to_numpy()
    )

    levels, slack = (FINEST, slack_km / EARTH_RADIUS_KM) if is_complete else (1, 0.0)
    cells, target_indices = cube_grid.refine_cell(cell, vectors, count, levels, slack)
    offsets = np.flatnonzero(np.diff(cells, prepend=-1, append=-1))
    cells = cells[offsets[:-1]]
    candidates = targets.take(target_indices).to_struct_array().combine_chunks()
    # Spark's row format adds one 8-byte word per field, plus two more, to the values themselves.
    target_bytes = candidates.nbytes // len(candidates) + 8 * (targets.num_columns + 2)
    return pa.table(
        {
            "cell": cells,
            "is_open": (cells >> LEVEL_BIT < FINEST) & (not is_complete),
            "bytes": np.diff(offsets) * target_bytes,
            "candidates": pa.ListArray.from_arrays(
                offsets.astype(np.int32), candidates
            ),
        }
    )


def _coordinate(df: DataFrame, name: str) -> Column:
    """Convert a column or struct field of any type to a finite double, or null if invalid."""
    column = col("`" + name.replace("`", "``") + "`" if name in df.columns else name)
    if isinstance(df.select(column).schema[0].dataType, NumericType):
        return finite_or_null(column.cast("double"))
    return to_number(column.cast("string"))


def _point_of(struct_col: str) -> Point:
    return f"{struct_col}.lat", f"{struct_col}.lon"


class _TempColumns:
    """Unique temporary column names for one lookup, to avoid collisions with input columns."""

    def __init__(self) -> None:
        suffix = uuid.uuid4().hex[:12]
        self.names = [
            f"_{name}_{suffix}"
            for name in ("at", "unit", "square", "candidates", "terms")
        ]
        self.at, self.unit, self.square, self.candidates, self.terms = self.names

    def another(self) -> str:
        self.names.append(f"{self.at}_{len(self.names)}")
        return self.names[-1]


@dataclass(frozen=True, eq=False)
class NearestIndex:
    """A materialized spatial index for finding the ``count`` nearest targets to any point.

    An index too large to broadcast also stores the ids of its subdivided cells in ``divided``.
    """

    cells: DataFrame
    divided: DataFrame | None
    levels: tuple[int, ...]
    count: int
    is_exact: bool

    @classmethod
    def build(
        cls,
        targets: DataFrame,
        tie_break: Sequence[str],
        count: int = 1,
        slack_km: float = 0.0,
    ) -> "NearestIndex":
        """Index rows with finite ``lat`` and ``lon``; ``tie_break`` orders equidistant targets.

        With ``slack_km``, a lookup may return a target that much farther away than the nearest.
        Cells are then subdivided down to a few candidates, which are compared without trigonometry.

        Each task processes at most one block of targets. Small inputs take one pass, and larger ones
        take another for each level of cells that still has more than a block of candidates.
        """
        if slack_km and count > 1:
            raise ValueError("an index with slack finds only one target")
        if slack_km:
            targets = targets.withColumn("unit", cube_grid.to_unit_vector(PLACE))
            targets = targets.select("*", "unit.*").drop("unit")
        spark = targets.sparkSession
        block_rows = max(1, BLOCK_ROWS.get(spark) // _BLOCK_DIVISOR)
        pending, row_count = materialize_with_count(
            targets.select(struct("*").alias("target"))
        )
        schema = StructType.fromDDL("cell bigint, is_open boolean, bytes bigint").add(
            "candidates", ArrayType(pending.schema["target"].dataType)
        )
        faces = explode(lit(cube_grid.FACES)).alias("cell")
        pending = pending.select(
            "target", faces, lit(row_count // block_rows + 1).alias("shares")
        )
        leaf_dfs, levels, index_bytes = [], set(), 0
        while True:
            refined, metrics = materialize_with_metrics(
                pending.withColumn("share", pmod(xxhash64("target"), "shares"))
                .groupBy("cell", "share")
                .applyInArrow(
                    lambda block: _refine_block(block, count, tie_break, slack_km),
                    schema,
                ),
                open=count_if("is_open"),
                size=expr("sum(if(is_open, 0, bytes))"),
                levels=expr(
                    f"collect_set(if(is_open, NULL, shiftright(cell, {LEVEL_BIT})))"
                ),
            )
            leaf_dfs.append(refined.where("NOT is_open").select("cell", "candidates"))
            levels.update(metrics["levels"])
            index_bytes += metrics["size"] or 0
            if not metrics["open"]:
                break
            pending = refined.where("is_open").select(
                "cell", explode("candidates").alias("target")
            )
            block_counts = pending.groupBy("cell").agg(
                ceil(F.count("*") / block_rows).alias("shares")
            )
            pending = skew_join(pending, block_counts, "cell")

        cells = functools.reduce(DataFrame.union, leaf_dfs)
        if len(leaf_dfs) > 1:
            cells = materialize(cells)
        levels = tuple(sorted(levels or {COARSEST}))
        broadcast_limit = BROADCAST_BYTES.get(spark)
        if index_bytes <= broadcast_limit:
            return cls(broadcast(cells), None, levels, count, not slack_km)
        parents = cells.select(cube_grid.parent_of("cell").alias("cell")).distinct()
        subdivided, row_count = materialize_with_count(parents)
        subdivided = (
            broadcast(subdivided)
            if row_count * _ID_BYTES <= broadcast_limit
            else subdivided
        )
        return cls(cells, subdivided, levels, count, not slack_km)

    def nearest(
        self,
        df: DataFrame,
        point_cols: Point,
        output_col: str,
        distance_col: str | None = None,
    ) -> DataFrame:
        """Add the nearest target as a struct, and its distance in km if ``distance_col`` is given.

        ``point_cols`` names any two numeric or string columns or struct fields. The struct is null
        if there are no targets or the coordinates are not finite. Other columns are unchanged.
        """
        df, temp = self._measure(df, point_cols)
        nearest_index = (
            f"int(array_position({temp.terms}, array_min({temp.terms}))) - 1"
        )
        target_col = temp.another()
        df = with_pushdown_barrier(
            df, **{target_col: expr(f"get({temp.candidates}, {nearest_index})")}
        )
        new_cols = (
            {distance_col: distance_km(_point_of(temp.at), _point_of(target_col))}
            if distance_col
            else {}
        )
        return df.withColumns({output_col: col(target_col), **new_cols}).drop(
            *temp.names
        )

    def ranked(self, df: DataFrame, point_cols: Point, output_col: str) -> DataFrame:
        """Explode each row by its nearest targets, adding ``nearness`` (1-based) and ``distance_km``."""
        df, temp = self._measure(df, point_cols)
        terms = f"slice({temp.terms}, 1, size({temp.candidates}))"
        sorted_terms = f"sort_array(transform({terms}, (term, i) -> struct(term, i)))"
        rank_col = temp.another()
        entry_col = temp.another()
        target_col = temp.another()
        new_cols = {
            "nearness": col(rank_col) + 1,
            output_col: col(target_col),
            "distance_km": distance_km(_point_of(temp.at), _point_of(target_col)),
        }
        top_k = posexplode(F.slice(expr(sorted_terms), 1, self.count)).alias(
            rank_col, entry_col
        )
        return (
            df.select("*", top_k)
            .withColumn(target_col, expr(f"get({temp.candidates}, {entry_col}.i)"))
            .withColumns(new_cols)
            .drop(*temp.names)
        )

    def _measure(
        self, df: DataFrame, point_cols: Point
    ) -> tuple[DataFrame, _TempColumns]:
        """Add the candidates of each row's cell, and sort keys that order them by distance."""
        temp = _TempColumns()
        point = struct(
            *(
                _coordinate(df, name).alias(axis)
                for name, axis in zip(point_cols, PLACE)
            )
        )
        df = with_pushdown_barrier(df, **{temp.at: point})
        df = with_pushdown_barrier(
            df, **{temp.unit: cube_grid.to_unit_vector(_point_of(temp.at))}
        )
        df = with_pushdown_barrier(
            df, **{temp.square: cube_grid.finest_square(temp.unit)}
        )
        df = (
            self._by_level(df, temp)
            if self.divided is None
            else self._by_own_cell(df, temp)
        )
        return df.withColumn(temp.terms, self._terms(temp)), temp

    def _by_level(self, df: DataFrame, temp: _TempColumns) -> DataFrame:
        """Join the index once per level, reusing one broadcast. Exactly one level matches a point."""
        candidate_cols = []
        for level in self.levels:
            cell_col = temp.another()
            level_candidates_col = temp.another()
            condition = cube_grid.cell_at(temp.square, level) == col(cell_col)
            df = df.join(
                self.cells.toDF(cell_col, level_candidates_col), condition, "left"
            )
            candidate_cols.append(level_candidates_col)
        return df.withColumn(temp.candidates, coalesce(*candidate_cols))

    def _by_own_cell(self, df: DataFrame, temp: _TempColumns) -> DataFrame:
        """Join the index once on each point's leaf cell, the finest whose parent was subdivided."""
        leaf_cell = cube_grid.cell_at(temp.square, self.levels[0])
        for level in self.levels[1:]:
            parent_col = temp.another()
            condition = cube_grid.cell_at(temp.square, level - 1) == col(parent_col)
            df = df.join(self.divided.toDF(parent_col), condition, "left")
            leaf_cell = when(isnull(parent_col), leaf_cell).otherwise(
                cube_grid.cell_at(temp.square, level)
            )
        cell_col = temp.another()
        return df.join(
            self.cells.toDF(cell_col, temp.candidates),
            leaf_cell == col(cell_col),
            "left",
        )

    def _terms(self, temp: _TempColumns) -> Column:
        """Return each candidate's haversine (squared chord with slack) as a null-padded array.

        Spark generates code for expressions but interprets lambdas, so the loop is unrolled for
        arrays of typical size.
        """

        def distance_term_sql(target: str) -> str:
            if self.is_exact:
                return haversine_sql(_point_of(temp.at), _point_of(target))
            deltas = (f"({temp.unit}.{axis} - {target}.{axis})" for axis in "xyz")
            return " + ".join(f"{delta} * {delta}" for delta in deltas)

        unroll_size = self.count + cube_grid.max_extra_candidates(self.is_exact)
        unrolled = ", ".join(
            distance_term_sql(f"get({temp.candidates}, {i})")
            for i in range(unroll_size)
        )
        fallback = (
            f"transform({temp.candidates}, target -> {distance_term_sql('target')})"
        )
        return expr(
            f"if(size({temp.candidates}) <= {unroll_size}, array({unrolled}), {fallback})"
        )

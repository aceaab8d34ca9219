"""A hierarchical spatial index on the sphere, with nearest-neighbour candidates for each cell.

The sphere is projected from its centre onto the six faces of a cube, and each level subdivides a
square into a 4x4 grid. Cells therefore have a similar shape everywhere, including at the poles.
Their edges are great circles, so a cell lies on one side of a plane if and only if its corners do.
Cells are about 600 km wide at level 2 and about 40 metres wide at level 9.
"""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import expr

from waylake.functions.geo import Point

COARSEST, FINEST = 2, 9

# Bit offsets of the level, face and row in a cell id. The column occupies the lowest bits.
LEVEL_BIT, _FACE_BIT, _ROW_BIT = 44, 40, 20
FACES = [face << _FACE_BIT for face in range(6)]

# A cell is subdivided while it has too many candidates and one is within this many cell widths.
# Without this limit, the narrow Voronoi regions of collinear targets would be refined all around
# the globe.
_NEARBY_WIDTHS = 3

# Probe points used to select the pivots for pruning: a cell's centre and its four corners.
_PROBE_OFFSETS = ((0, 0), (1, 1), (1, -1), (-1, 1), (-1, -1))

# Upper bound on the floating-point error of a dot product of unit vectors.
_ROUNDING_TOLERANCE = 1e-14


def max_extra_candidates(is_exact: bool) -> int:
    """Return how many candidates beyond the requested k a cell may have without being split."""
    return 15 if is_exact else 3


def to_unit_vector(point: Point) -> Column:
    """Convert a finite point to a struct of ``x``, ``y`` and ``z`` on the unit sphere."""
    lat, lon = (f"radians({degrees})" for degrees in point)
    x = f"cos({lat}) * cos({lon})"
    y = f"cos({lat}) * sin({lon})"
    return expr(f"struct({x} AS x, {y} AS y, sin({lat}) AS z)")


def finest_square(vector_col: str) -> Column:
    """Map a ``to_unit_vector`` column to its finest-level ``face``, ``row`` and ``col`` struct."""
    x, y, z = (f"{vector_col}.{axis}" for axis in "xyz")
    max_abs = f"greatest(abs({x}), abs({y}), abs({z}))"
    scale = f"{(4**FINEST - 1e-7) / 2}D"

    def by_major_axis(on_x: str, on_y: str, on_z: str) -> str:
        return f"CASE {max_abs} WHEN abs({x}) THEN {on_x} WHEN abs({y}) THEN {on_y} ELSE {on_z} END"

    face = by_major_axis(
        f"if({x} < 0, 3L, 0)", f"if({y} < 0, 4, 1)", f"if({z} < 0, 5, 2)"
    )
    row = f"floor(({by_major_axis(y, z, x)} / {max_abs} + 1) * {scale})"
    col = f"floor(({by_major_axis(z, x, y)} / {max_abs} + 1) * {scale})"
    return expr(f"struct({face} AS face, {row} AS row, {col} AS col)")


def cell_at(square_col: str, level: int) -> Column:
    """Return the id of the cell at ``level`` that contains a ``finest_square``."""
    shift = 2 * (FINEST - level)
    return expr(
        f"{level << LEVEL_BIT} | shiftleft({square_col}.face, {_FACE_BIT})"
        f" | shiftleft(shiftright({square_col}.row, {shift}), {_ROW_BIT})"
        f" | shiftright({square_col}.col, {shift})"
    )


def parent_of(cell: str) -> Column:
    """Return the id of the parent cell."""
    row = f"shiftright({cell} % {1 << _FACE_BIT}, {_ROW_BIT})"
    col = f"{cell} % {1 << _ROW_BIT}"
    return expr(
        f"shiftleft(shiftright({cell}, {_FACE_BIT}), {_FACE_BIT}) - {1 << LEVEL_BIT}"
        f" + shiftleft({row} DIV 4, {_ROW_BIT}) + {col} DIV 4"
    )


def unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Convert coordinates in degrees to rows of x, y and z on the unit sphere."""
    lat, lon = np.radians(lat), np.radians(lon)
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a, b)


@dataclass(frozen=True)
class _Candidates:
    """Nearest-neighbour candidates on one cube face, as (square, target) pairs grouped by square.

    ``centres`` and ``vectors`` hold the square and target coordinates, with the face's axis first.
    ``debts`` holds the accumulated error bound: the angle by which a target may be farther than the
    pruned targets it replaces.
    """

    level: int
    squares: np.ndarray
    centres: np.ndarray
    members: np.ndarray
    vectors: np.ndarray
    debts: np.ndarray

    @property
    def half_side(self) -> float:
        return 0.25**self.level

    def where(self, mask: np.ndarray) -> "_Candidates":
        columns = (self.squares, self.centres, self.members, self.vectors, self.debts)
        return _Candidates(
            self.level, *(values.compress(mask, axis=0) for values in columns)
        )

    def divided(self) -> "_Candidates":
        """Subdivide each square into 16 children that inherit all of its candidates."""
        offsets = (np.arange(4)[:, None] << _ROW_BIT | np.arange(4)).reshape(16, 1)
        squares = (4 * self.squares + offsets).ravel()
        grid_coords = np.column_stack(np.divmod(squares, 1 << _ROW_BIT))
        centres = np.insert(
            (2 * grid_coords + 1) * self.half_side / 4 - 1, 0, 1, axis=1
        )
        members = np.tile(self.members, 16)
        vectors = np.tile(self.vectors, (16, 1))
        errors = np.tile(self.debts, 16)
        return _Candidates(self.level + 1, squares, centres, members, vectors, errors)

    def pruned(self, k: int, probe: tuple[int, int], tolerance: float) -> "_Candidates":
        """Drop targets that are never closer than a pivot by over ``tolerance`` in their square.

        A square's pivots are the ``k`` candidates nearest to the probe point. They inherit the
        error bounds of the dropped targets, so the accumulated error stays within ``tolerance``.
        """
        is_first = np.diff(self.squares, prepend=-1) != 0
        starts = np.flatnonzero(is_first)
        group_ids = is_first.cumsum() - 1
        similarity = _dot(
            self.centres + self.half_side * np.array([0, *probe]), self.vectors
        )
        keep_mask = np.zeros(len(group_ids), dtype=bool)
        errors = self.debts.copy()
        for _ in range(k):
            is_nearest = (
                similarity == np.maximum.reduceat(similarity, starts)[group_ids]
            )
            pivots = np.maximum.reduceat(is_nearest * np.arange(len(group_ids)), starts)
            similarity[pivots] = -np.inf
            delta = self.vectors[pivots].take(group_ids, axis=0) - self.vectors
            corner_gain = (
                self.half_side * 1.0001 * (abs(delta[:, 1]) + abs(delta[:, 2]))
            )
            margin = corner_gain + _ROUNDING_TOLERANCE - _dot(self.centres, delta)
            if not tolerance:
                keep_mask |= margin >= 0
                continue
            error_bound = self.debts + self._greatest_saving(
                margin, np.linalg.norm(delta, axis=1)
            )
            keep_mask |= error_bound > tolerance
            errors[pivots] = np.maximum.reduceat(
                np.where(keep_mask, 0, error_bound), starts
            )
            keep_mask[pivots] = True
        return replace(self, debts=errors).where(keep_mask)

    def _greatest_saving(self, margin: np.ndarray, chord: np.ndarray) -> np.ndarray:
        """Bound the angle by which a target can be closer than its pivot to a point in the square.

        The bound is twice the point's distance from their bisector, capped at their separation.
        """
        min_norm = np.maximum(
            np.linalg.norm(self.centres, axis=1) - 2 * self.half_side, 1
        )
        bisector_dist = np.maximum(margin, 0) / np.maximum(
            chord * min_norm, _ROUNDING_TOLERANCE
        )
        return 2 * np.arcsin(np.minimum(bisector_dist, chord / 2).clip(max=1))

    def worth_dividing(
        self, max_candidates: int, location_ids: np.ndarray
    ) -> np.ndarray:
        """Flag pairs whose square has too many distinct candidate locations, at least one nearby.

        Squares coarser than ``COARSEST`` are always flagged.
        """
        unit_centres = self.centres / np.linalg.norm(
            self.centres, axis=1, keepdims=True
        )
        chords = np.linalg.norm(unit_centres - self.vectors, axis=1)
        pairs = pd.DataFrame({"spot": location_ids[self.members], "chord": chords})
        by_square = pairs.groupby(self.squares, sort=False)
        exceeds_limit = by_square["spot"].transform("nunique") > max_candidates
        is_nearby = (
            by_square["chord"].transform("min") < _NEARBY_WIDTHS * 2 * self.half_side
        )
        return (exceeds_limit & is_nearby).to_numpy() | (self.level < COARSEST)


def refine_cell(
    cell: int, targets: np.ndarray, k: int, levels: int, tolerance: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Subdivide a cell by up to ``levels`` levels, given its candidate targets as unit vectors.

    Returns parallel arrays of descendant cell ids and target indices, grouped by cell. Each target
    may be among the ``k`` nearest to some point in its cell, and the cells cover the input cell.
    With a nonzero angular ``tolerance`` the result is approximate: each point is only guaranteed a
    target at most that much farther away than its true nearest neighbour.
    """
    level = cell >> LEVEL_BIT
    face = cell >> _FACE_BIT & 7
    max_level = min(level + levels, FINEST)
    vectors = np.roll(targets, -face, axis=1) * [-1 if face > 2 else 1, 1, 1]
    # Subdividing cannot separate coincident targets (e.g. longitude 0 and 360), so count them once.
    location_ids = np.unique(
        np.rint(vectors * 1e6).astype(np.int64), axis=0, return_inverse=True
    )[1]

    squares = np.full(len(vectors), cell % (1 << _FACE_BIT))
    indices = np.arange(len(vectors))
    errors = np.zeros(len(vectors))
    pairs = _Candidates(
        level, squares, np.zeros_like(vectors), indices, vectors, errors
    )
    cells = []
    members = []
    max_candidates = k + max_extra_candidates(is_exact=not tolerance)
    while len(pairs.squares):
        pairs = pairs.divided()
        for probe in _PROBE_OFFSETS:
            pairs = pairs.pruned(k, probe, tolerance)
        split_mask = pairs.worth_dividing(max_candidates, location_ids) & (
            pairs.level < max_level
        )
        cells.append(
            pairs.level << LEVEL_BIT | face << _FACE_BIT | pairs.squares[~split_mask]
        )
        members.append(pairs.members[~split_mask])
        pairs = pairs.where(split_mask)
    return np.concatenate(cells), np.concatenate(members)

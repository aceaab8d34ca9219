"""Vectorised polyline geometry, using an equirectangular projection centred on each query point.

A polyline is a ``vertices`` column of (longitude, latitude) pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from waylake.functions.geo import KM_PER_DEGREE
from waylake.operators.skew import salt_hot_keys
from waylake.settings import BLOCK_ROWS

# Array elements processed per chunk, which bounds a task's memory use.
_CELLS_PER_STEP = 250_000


def _chunk_polylines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches of polylines into chunks of about ``_CELLS_PER_STEP`` vertices."""
    for batch in batches:
        num_chunks = len(batch["vertices"].values) // _CELLS_PER_STEP + 1
        yield from pa.Table.from_batches([batch]).to_batches(
            len(batch) // num_chunks + 1
        )


def _coordinates(vertices: pa.Array) -> np.ndarray:
    """Flatten an array of polylines into a row of longitudes and a row of latitudes."""
    return vertices.flatten().flatten().to_numpy().reshape(-1, 2).T


def _segment_distance_km(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Compute point-to-segment distances. The first axis of each array is (longitude, latitude)."""
    km_per_lon_degree = KM_PER_DEGREE * np.cos(np.radians(point[1]))
    x = (start[0] - point[0]) * km_per_lon_degree
    y = (start[1] - point[1]) * KM_PER_DEGREE
    dx = (end[0] - start[0]) * km_per_lon_degree
    dy = (end[1] - start[1]) * KM_PER_DEGREE
    fraction = np.clip(-(x * dx + y * dy) / np.maximum(dx * dx + dy * dy, 1e-300), 0, 1)
    return np.hypot(x + fraction * dx, y + fraction * dy)


def _douglas_peucker(
    line: np.ndarray, keep_mask: np.ndarray, tolerance_km: float
) -> np.ndarray:
    """Extend ``keep_mask``, initially the polyline endpoints, splitting all pending spans at once."""
    anchors = np.flatnonzero(keep_mask)
    pending = np.flatnonzero(~keep_mask)
    next_anchor = np.searchsorted(anchors, pending)
    left = anchors[next_anchor - 1]
    right = anchors[next_anchor]
    while len(pending):
        distance = np.nan_to_num(
            _segment_distance_km(line[:, pending], line[:, left], line[:, right]),
            nan=np.inf,
        )
        is_span_start = np.diff(left, prepend=-1) != 0
        starts = np.flatnonzero(is_span_start)
        span = is_span_start.cumsum() - 1
        max_distance = np.maximum.reduceat(distance, starts)[span]
        pivot = np.minimum.reduceat(
            np.where(distance == max_distance, pending, len(keep_mask)), starts
        )[span]
        should_split = max_distance > tolerance_km
        keep_mask[pivot[should_split]] = True
        left = np.where(pending > pivot, pivot, left)
        right = np.where(pending < pivot, pivot, right)
        still_pending = should_split & (pending != pivot)
        pending = pending[still_pending]
        left = left[still_pending]
        right = right[still_pending]
    return keep_mask


def simplify(lines: DataFrame, tolerance_km: float) -> DataFrame:
    """Replace non-empty ``vertices`` with one row per vertex retained by Douglas-Peucker.

    Adds the 0-based ``vertex_no`` and the unchanged ``lon`` and ``lat``. There is no shuffle.
    """

    def simplify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunk_polylines(batches):
            sizes = batch["vertices"].value_lengths().to_numpy()
            row_index = np.repeat(np.arange(len(sizes)), sizes)
            vertex_no = np.arange(len(row_index)) - (sizes.cumsum() - sizes)[row_index]
            line = _coordinates(batch["vertices"])
            is_endpoint = (vertex_no == 0) | (vertex_no == sizes[row_index] - 1)
            keep_mask = _douglas_peucker(line, is_endpoint, tolerance_km)
            result = batch.drop_columns(["vertices"]).take(row_index[keep_mask])
            for name, values in (
                ("vertex_no", vertex_no),
                ("lon", line[0]),
                ("lat", line[1]),
            ):
                result = result.append_column(name, pa.array(values[keep_mask]))
            yield result

    vertex_schema = StructType.fromDDL("vertex_no bigint, lon double, lat double")
    return lines.mapInArrow(
        simplify_batches, StructType([*lines.drop("vertices").schema, *vertex_schema])
    )


def _offsets_km(points: np.ndarray, line: np.ndarray) -> np.ndarray:
    """Compute each point's minimum distance to a polyline.

    Consecutive segments are grouped into runs with bounding boxes. A point is compared with the run
    that has the nearest box, and then only with runs whose box is nearer than the best distance.
    """
    num_vertices = line.shape[1]
    run_size = int(np.sqrt(num_vertices)) + 1
    runs = line[
        :,
        np.minimum(
            np.arange(0, num_vertices, run_size)[:, None] + np.arange(run_size + 1),
            num_vertices - 1,
        ),
    ]
    bbox_min = runs.min(axis=2)[:, None]
    bbox_max = runs.max(axis=2)[:, None]

    def distance_to_runs(chunk: np.ndarray, run_ids: np.ndarray) -> np.ndarray:
        return _segment_distance_km(
            chunk[..., None], runs[:, run_ids, :-1], runs[:, run_ids, 1:]
        ).min(axis=1)

    def distance_to_line(chunk: np.ndarray) -> np.ndarray:
        gap = np.maximum(
            np.maximum(bbox_min - chunk[..., None], chunk[..., None] - bbox_max), 0
        )
        bbox_km = KM_PER_DEGREE * np.hypot(
            gap[0] * np.cos(np.radians(chunk[1]))[:, None], gap[1]
        )
        min_km = np.full(chunk.shape[1], np.inf)
        pending = np.arange(chunk.shape[1])
        while len(pending):
            nearest_run = bbox_km[pending].argmin(axis=1)
            min_km[pending] = np.fmin(
                min_km[pending], distance_to_runs(chunk[:, pending], nearest_run)
            )
            bbox_km[pending, nearest_run] = np.inf
            pending = pending[bbox_km[pending].min(axis=1) < min_km[pending]]
        return min_km

    num_chunks = points.shape[1] * run_size // _CELLS_PER_STEP + 1
    return np.concatenate(
        [
            distance_to_line(chunk)
            for chunk in np.array_split(points, num_chunks, axis=1)
        ]
    )


def with_offset(points: DataFrame, lines: DataFrame, on: str) -> DataFrame:
    """Add ``offset_km``, the distance from ``latitude`` and ``longitude`` to the key's polyline.

    ``lines`` has one row of non-empty ``vertices`` per key; points without a line are dropped.
    ``points`` is read twice. A line is shuffled once per block of its points, not once per point.
    """
    columns = points.columns

    def compute_offsets(group: pa.Table, line: pa.Table) -> pa.Table:
        group = group.select(columns)
        if not (len(group) and len(line)):
            return group.slice(0, 0).append_column(
                "offset_km", pa.array([], pa.float64())
            )
        coords = np.array([group["longitude"].to_numpy(), group["latitude"].to_numpy()])
        offsets = _offsets_km(coords, _coordinates(line["vertices"].combine_chunks()))
        return group.append_column("offset_km", pa.array(offsets))

    schema = StructType([*points.schema]).add("offset_km", "double")
    block_rows = BLOCK_ROWS.get(points.sparkSession)
    salted = salt_hot_keys(points, lines.select(on, "vertices"), [on], block_rows)
    return salted.cogroup().applyInArrow(compute_offsets, schema)

"""Simple, unoptimized reference implementations used to verify the library's algorithms."""

import heapq
import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Hashable, Iterable

import numpy as np


def km(lat_a, lon_a, lat_b, lon_b):
    """Return the haversine distance in km between points or arrays of points."""
    haversine = np.sin(np.radians(np.subtract(lat_a, lat_b)) / 2) ** 2
    cos_product = np.cos(np.radians(lat_a)) * np.cos(np.radians(lat_b))
    haversine = (
        haversine + cos_product * np.sin(np.radians(np.subtract(lon_a, lon_b)) / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(np.clip(haversine, 0, 1)))


def distance_matrix_km(points_a: list, points_b: list) -> np.ndarray:
    """Return the pairwise distances between two lists of (latitude, longitude) points."""
    a, b = (np.array(points, float).reshape(-1, 2) for points in (points_a, points_b))
    return km(a[:, :1], a[:, 1:], b[:, 0], b[:, 1])


def normalise_name(name: str | None) -> str:
    unaccented = "".join(
        c
        for c in unicodedata.normalize("NFD", name or "")
        if not unicodedata.combining(c)
    )
    return " ".join(re.findall(r"[^ \t\n\r\f\v]+", unaccented.lower()))


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    component_by_node = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = root
                stack += neighbours[node]
    return component_by_node


def dbscan(ids: list, points: list, radius_km: float, min_points: int) -> dict:
    """Map each ID to its point type (core, border or noise) and cluster ID."""
    in_radius = distance_matrix_km(points, points) <= radius_km
    is_core = in_radius.sum(axis=1) >= min_points
    core_edges = (
        (ids[a], ids[b])
        for a, b in zip(*np.nonzero(in_radius & is_core & is_core[:, None]))
    )
    cluster_by_id = components((ids[i] for i in np.flatnonzero(is_core)), core_edges)
    labels = {}
    for i, point_id in enumerate(ids):
        nearby_clusters = [
            cluster_by_id[ids[j]] for j in np.flatnonzero(in_radius[i] & is_core)
        ]
        labels[point_id] = (
            ("core" if is_core[i] else "border", min(nearby_clusters))
            if nearby_clusters
            else ("noise", None)
        )
    return labels


def dijkstra(edges: Iterable[tuple], sources: Iterable) -> dict:
    """Return the shortest-path distance from each reachable node to its nearest source."""
    neighbours = defaultdict(list)
    for a, b, length in edges:
        neighbours[a].append((b, length))
        neighbours[b].append((a, length))
    distances = {}
    queue = sorted((0.0, source) for source in sources)
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = distance
            for neighbour, length in neighbours[node]:
                heapq.heappush(queue, (distance + length, neighbour))
    return distances


def pagerank(nodes: list, weights: dict[tuple, int], damping: float = 0.85) -> dict:
    size = len(nodes)
    node_index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((size, size))
    for (source, target), weight in weights.items():
        transitions[node_index[target], node_index[source]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    system = np.eye(size) - damping * transitions / transitions.sum(axis=0)
    return dict(
        zip(nodes, np.linalg.solve(system, np.full(size, 1 - damping) / size).tolist())
    )


def modularity(weights: dict[tuple, int], membership: dict) -> float:
    total_weight = sum(weights.values())
    strengths = defaultdict(int)
    for edge, weight in weights.items():
        for node in edge:
            strengths[membership[node]] += weight
    internal_weight = sum(
        weight for (a, b), weight in weights.items() if membership[a] == membership[b]
    )
    return internal_weight / total_weight - sum(
        (strength / total_weight / 2) ** 2 for strength in strengths.values()
    )


def greedy_communities(weights: dict[tuple, int]) -> dict:
    """Merge the pair of communities with the largest modularity gain until no gain remains."""
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.array(
        [
            [weights.get((a, b), 0) + weights.get((b, a), 0) for b in nodes]
            for a in nodes
        ]
    )
    gains = (
        adjacency
        - np.outer(adjacency.sum(axis=0), adjacency.sum(axis=0)) / adjacency.sum()
    )
    np.fill_diagonal(gains, -np.inf)
    membership = np.arange(len(nodes))
    while gains.max() > 0:
        target, source = np.unravel_index(gains.argmax(), gains.shape)
        gains[target] = gains[:, target] = gains[target] + gains[source]
        gains[source] = gains[:, source] = -np.inf
        membership[membership == source] = target
    return dict(zip(nodes, membership))


def max_matching_size(adjacency: np.ndarray) -> int:
    row_by_column = {}

    def try_augment(row: int, visited: set) -> bool:
        for column in np.flatnonzero(adjacency[row]):
            if column not in visited:
                visited.add(column)
                if column not in row_by_column or try_augment(
                    row_by_column[column], visited
                ):
                    row_by_column[column] = row
                    return True
        return False

    return sum(try_augment(row, set()) for row in range(len(adjacency)))


def offset_km(point: list, start: list, end: list) -> float:
    """Return the distance in km from a [longitude, latitude] point to a segment.

    Uses an equirectangular projection centred on the point.
    """
    km_per_lon_degree = 111.195 * math.cos(math.radians(point[1]))
    a, b = (
        complex((lon - point[0]) * km_per_lon_degree, (lat - point[1]) * 111.195)
        for lon, lat in (start, end)
    )
    fraction = 0 if a == b else min(1, max(0, (-a / (b - a)).real))
    return abs(a + fraction * (b - a))


def douglas_peucker(line: list, tolerance_km: float) -> list[int]:
    retained_indices = {0, len(line) - 1}
    spans = [(0, len(line) - 1)]
    while spans:
        first, last = spans.pop()
        offsets = {
            i: offset_km(line[i], line[first], line[last])
            for i in range(first + 1, last)
        }
        if (
            offsets
            and offsets[farthest := max(offsets, key=offsets.get)] > tolerance_km
        ):
            retained_indices.add(farthest)
            spans += [(first, farthest), (farthest, last)]
    return sorted(retained_indices)


def kmeans_cost(points: np.ndarray, k: int, seed: int) -> float:
    """Return the within-cluster sum of squares from one k-means++ run."""
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: list) -> np.ndarray:
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    centroids = [rng.choice(points)]
    while (
        len(centroids) < k
        and (weights := squared_distances(centroids).min(axis=1)).any()
    ):
        centroids.append(rng.choice(points, p=weights / weights.sum()))
    for _ in range(100):
        labels = squared_distances(centroids).argmin(axis=1)
        centroids = [
            points[labels == label].mean(axis=0) for label in np.unique(labels)
        ]
    return squared_distances(centroids).min(axis=1).sum()

"""Segmentation lattices for batches of strings, given a vocabulary of pieces.

An Aho-Corasick automaton finds the pieces that end at each byte. Matching is vectorised across
strings, so the loops run once per byte of the longest string, not once per byte of input.
"""

import itertools
import pickle
from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from waylake.llm.batches import (
    Segments,
    gather_runs,
    lengths_to_offsets,
    strings_to_bytes,
    chunk_slices,
    bytes_to_strings,
)

# Bytes of distinct segments per lattice, kept small so that its arrays fit in the CPU cache.
_LATTICE_BYTES = 128 << 10


def _build_trie(pieces: Sequence[bytes]) -> tuple[list[dict[int, int]], dict[int, int]]:
    """Return each trie node's children keyed by byte, and each terminal node's piece index."""
    children, piece_by_node = [{}], {}
    for index, piece in enumerate(pieces):
        node = 0
        for byte in piece:
            node = children[node].setdefault(byte, len(children))
            if node == len(children):
                children.append({})
        piece_by_node[node] = index
    return children, piece_by_node


class PieceMatcher:
    """An Aho-Corasick automaton over distinct pieces, which must include all 256 single bytes.

    Failure links are compiled into the transition table. A byte's high nibble selects a row of 16
    next states. To keep the table small, each state shares unchanged rows with its failure state.
    """

    def __init__(self, pieces: Sequence[bytes]):
        children, piece_by_node = _build_trie(pieces)
        if (
            0 in piece_by_node
            or sum(child in piece_by_node for child in children[0].values()) < 256
        ):
            raise ValueError(
                "the pieces must include every single byte, and none may be empty"
            )
        transitions = [[0] * 16]
        row_indices = [[0] * 16] * len(children)
        outputs = [()] * len(children)
        queue = deque([(0, 0)])
        while queue:
            node, failure = queue.popleft()
            failure_rows = row_indices[failure]
            node_rows = row_indices[node] = list(failure_rows)
            outputs[node] = (
                (piece_by_node[node], *outputs[failure])
                if node in piece_by_node
                else outputs[failure]
            )
            for byte, child in children[node].items():
                high, low = divmod(byte, 16)
                queue.append((child, transitions[failure_rows[high]][low]))
                if node_rows[high] == failure_rows[high]:
                    node_rows[high] = len(transitions)
                    transitions.append(list(transitions[failure_rows[high]]))
                transitions[node_rows[high]][low] = child
        self._row_of = np.array(row_indices, np.int32)
        self._rows = np.array(transitions, np.int32)
        self._found = np.fromiter(itertools.chain.from_iterable(outputs), np.int64)
        self._found_offsets = lengths_to_offsets(
            np.fromiter(map(len, outputs), np.int64)
        )
        self.piece_lengths = np.fromiter(map(len, pieces), np.int64)
        self._never_adjacent = np.ones(1 << 16, bool)
        for piece in pieces:
            self._never_adjacent[[a << 8 | b for a, b in itertools.pairwise(piece)]] = (
                False
            )

    def __getstate__(self) -> bytes:
        """Compress the tables: they are highly repetitive and sent with each job that uses them."""
        return zstandard.compress(pickle.dumps(vars(self)))

    def __setstate__(self, state: bytes) -> None:
        vars(self).update(pickle.loads(zstandard.decompress(state)))

    def cut(self, texts: pa.Array) -> Segments:
        """Split texts between bytes never adjacent in a piece, where every segmentation splits."""
        data, offsets = strings_to_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._never_adjacent[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Segments.of(
            bytes_to_strings(data, boundaries), np.searchsorted(boundaries, offsets)
        )

    def step(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Return the next state for each of ``states``, given its input byte in ``data``."""
        return self._rows.take(
            self._row_of.take(states << 4 | data >> 4) << 4 | data & 15
        )

    def matches(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pieces that end at each state, longest first, and the per-state offsets."""
        return gather_runs(self._found, self._found_offsets, states)

    def lattices(self, strings: pa.Array) -> Iterator[tuple[slice, "Lattice"]]:
        """Split ``strings`` into chunks of bounded size and yield each one's slice and lattice."""
        for span in chunk_slices(np.diff(strings_to_bytes(strings)[1]), _LATTICE_BYTES):
            yield span, Lattice(self, strings[span])


class Level(NamedTuple):
    """The nodes at the same byte offset in their strings, and their incoming edges."""

    nodes: slice
    edges: slice
    groups: np.ndarray  # Offset of each node's first edge within ``edges``


class Lattice:
    """A graph with a node for each position in each string and an edge for each matched piece.

    Edge ``e`` goes from node ``start[e]`` to node ``end[e]`` and is labelled ``piece[e]``. A node's
    incoming edges are ordered longest first. String ``i`` ends at node ``final[i]``, and its first
    node has no incoming edges.
    """

    def __init__(self, matcher: PieceMatcher, strings: pa.Array):
        data, offsets = strings_to_bytes(strings)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        level_widths = np.cumsum(np.bincount(lengths)[::-1])[::-1]
        self._first_node = level_offsets = lengths_to_offsets(level_widths)
        self.size = int(level_offsets[-1])
        self.final = level_offsets[lengths]
        self.final[longest_first] += np.arange(len(lengths))

        states = current_states = np.zeros(self.size, np.int32)
        starts = offsets[longest_first]
        for position, (offset, width) in enumerate(
            zip(level_offsets[1:].tolist(), level_widths[1:].tolist())
        ):
            current_states = matcher.step(
                current_states[:width], data[starts[:width] + position]
            )
            states[offset : offset + width] = current_states

        self.piece, self._first_edge = matcher.matches(states)
        self.end = np.repeat(np.arange(self.size), np.diff(self._first_edge))
        end_depth = np.repeat(
            np.arange(len(level_widths)), np.diff(self._first_edge[level_offsets])
        )
        start_depth = end_depth - matcher.piece_lengths[self.piece]
        self.start = self.end - level_offsets[end_depth] + level_offsets[start_depth]

    def levels(self, backwards: bool = False) -> Iterator[Level]:
        """Yield the levels in topological order, or in reverse if ``backwards`` is set."""
        depths = range(1, len(self._first_node) - 1)
        for depth in reversed(depths) if backwards else depths:
            nodes = slice(self._first_node[depth], self._first_node[depth + 1])
            edges = slice(self._first_edge[nodes.start], self._first_edge[nodes.stop])
            yield Level(nodes, edges, self._first_edge[nodes] - edges.start)

"""Array helpers for the work that tasks do on Arrow batches of text."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Text that a task works on at once. Its working arrays take about twenty times as much.
MAX_CHUNK_BYTES = 8 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def gather_runs(
    values: np.ndarray, offsets: np.ndarray, chosen: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Lay the ``chosen`` runs of ``values`` end to end, and return them with their new offsets."""
    first = offsets[chosen]
    lengths = offsets[chosen + 1] - first
    gathered = lengths_to_offsets(lengths)
    return (
        values[np.repeat(first - gathered[:-1], lengths) + np.arange(gathered[-1])],
        gathered,
    )


def chunk_slices(lengths: np.ndarray, limit: int) -> Iterator[slice]:
    """Divide items into runs whose lengths add up to at most ``limit``, or else are one item."""
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def _release_unused_memory() -> None:
    """Workers outlive their tasks, and the allocators of Arrow and NumPy keep their peaks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def chunk_strings(
    batches: Iterable[pa.Array], limit: int = MAX_CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Slice arrays of non-null strings into parts of at most ``limit`` bytes, or of one row."""
    for strings in batches:
        _release_unused_memory()
        for span in chunk_slices(pc.binary_length(strings).to_numpy(), limit):
            yield strings[span]
    _release_unused_memory()


def strings_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, without a copy, and the offsets of the strings."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``raw_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    digest = xxhash.xxh3_64_intdigest
    return np.array([digest(value, seed) for value in values], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers in which every bit affects all others (SplitMix64)."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Segments:
    """Texts cut into segments, with each distinct segment stored, and so worked on, only once.

    Text ``i`` consists of the segments ``distinct[ids[offsets[i] : offsets[i + 1]]]``.
    """

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, segments: pa.Array, offsets: np.ndarray) -> "Segments":
        encoded = segments.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def totals(self, per_distinct: np.ndarray) -> np.ndarray:
        """Add up, for each text, a value that is given for each distinct segment."""
        totals = np.zeros(len(self.offsets) - 1, per_distinct.dtype)
        filled = np.diff(self.offsets) > 0
        totals[filled] = np.add.reduceat(
            per_distinct[self.ids], self.offsets[:-1][filled]
        )
        return totals


def split_words(texts: pa.Array) -> Segments:
    """Cut non-null texts at ASCII white space."""
    parts = pc.ascii_split_whitespace(texts)
    # White space at either end of a text leaves an empty part there.
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(parts.value_lengths().to_numpy())
    ]
    return Segments.of(parts.flatten().filter(is_word), offsets)


def pack_integers(values: np.ndarray) -> bytes:
    """Compress unsigned integers by byte plane, so that small ones cost little in a shuffle."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack_integers(blob: bytes) -> np.ndarray:
    """The inverse of ``pack_integers``."""
    count = int.from_bytes(blob[:8], "little")
    planes = np.frombuffer(pa.decompress(blob[8:], 8 * count, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, count).T).view("<u8").ravel()

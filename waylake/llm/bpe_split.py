"""Vectorised pre-tokenization for byte-level BPE, based on character class lookups."""

import sys

import numpy as np
import pyarrow as pa
import regex

from waylake.llm.batches import Segments, strings_to_bytes, bytes_to_strings

# The published split pattern of the 50k byte-level vocabularies, and its contraction suffixes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)


class PatternSplitter:
    """Finds the matches of ``SPLIT_PATTERN`` several times faster than a regular expression."""

    def __init__(self) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
        self._class_of = np.full(len(code_points), _OTHER, np.uint8)
        for char_class, pattern in (
            (_LETTER, r"\p{L}+"),
            (_NUMBER, r"\p{N}+"),
            (_WHITE, r"\s+"),
        ):
            for match in regex.finditer(pattern, all_chars):
                self._class_of[match.start() : match.end()] = char_class

    def _match_starts(
        self, code_points: np.ndarray, text_starts: np.ndarray
    ) -> np.ndarray:
        """Return a mask of match starts. Like ``text_starts``, it has an end-of-input sentinel."""
        classes = self._class_of[code_points]
        starts = text_starts.copy()
        starts[1:-1] |= classes[1:] != classes[:-1]
        # A whitespace run's last character is its own match, or prefixes the next if it is a space.
        last_ws = np.flatnonzero(
            (classes[:-1] == _WHITE) & (classes[1:] != _WHITE) & ~text_starts[1:-1]
        )
        starts[last_ws] = True
        starts[last_ws + 1] = code_points[last_ws] != ord(" ")
        apostrophes = np.flatnonzero(starts[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            positions = apostrophes
            for offset, letter in enumerate(suffix, 1):
                positions = positions[~text_starts[positions + offset]]
                positions = positions[code_points[positions + offset] == ord(letter)]
            starts[positions + 1], starts[positions + 1 + len(suffix)] = False, True
        return starts

    def split(self, texts: pa.Array) -> Segments:
        """Split non-null texts into matches of ``SPLIT_PATTERN``."""
        data, offsets = strings_to_bytes(texts)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        is_char_start = np.append(data >> 6 != 0b10, True)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        is_boundary[is_char_start] = self._match_starts(
            code_points, is_boundary[is_char_start]
        )
        boundaries = np.flatnonzero(is_boundary)
        return Segments.of(
            bytes_to_strings(data, boundaries), np.searchsorted(boundaries, offsets)
        )

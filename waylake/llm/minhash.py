"""Word shingling, MinHash signatures and Bayesian pruning of candidate pairs.

Pruning follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012), using the variant that verifies the remaining candidates exactly.
"""

import bisect
import functools
import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waylake.llm.batches import (
    hash_strings,
    lengths_to_offsets,
    splitmix64,
    chunk_slices,
    split_words,
)

# Number of MinHash values compared between posterior checks.
_STEP = 32

# Shingles hashed per chunk, kept small so that they stay in the CPU cache for all hash functions.
_CACHED_SHINGLES = 1 << 16


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles.

    Texts are lower-cased and split on ASCII whitespace. A text with fewer than ``shingle_size``
    words, including an empty one, produces a single shingle of all its words.
    """
    words = split_words(pc.utf8_lower(texts))
    word_hashes = hash_strings(words.distinct)[words.ids]
    doc_shingles = []
    for start, stop in itertools.pairwise(words.offsets.tolist()):
        window_size = min(shingle_size, stop - start)
        shingles = np.zeros(stop - start - window_size + 1, np.uint64)
        for i in range(start, start + window_size):
            shingles += word_hashes[i : i + len(shingles)]
            shingles *= 0x9E3779B97F4A7C15
        shingles.sort()
        doc_shingles.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
    return doc_shingles


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their sets of ``shingle_words``-word
    shingles is at least ``threshold``. A signature stores one byte of each of ``hashes`` MinHash
    values. Banding has a false negative rate below ``tolerance`` for pairs at the threshold, and a
    pair is pruned once its posterior probability of meeting the threshold is below ``tolerance``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 192
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.tolerance < 1
        ):
            raise ValueError(f"out of range: {self}")

    @functools.cached_property
    def banding(self) -> tuple[int, int]:
        """The number of bands and rows per band, for the longest bands that meet the tolerance."""
        for rows_per_band in range(8, 0, -1):
            for num_bands in range(1, min(self.hashes // rows_per_band, 256) + 1):
                if (1 - self.threshold**rows_per_band) ** num_bands < self.tolerance:
                    return num_bands, rows_per_band
        raise ValueError(f"too few hashes for the threshold and tolerance: {self}")

    def posterior(self, matches: int, compared: int) -> float:
        """Return the probability that a pair meets the threshold, assuming a uniform prior."""
        # Different MinHash values can still collide in their stored byte. The upper tail of the
        # beta posterior equals the CDF of a binomial distribution with one more trial.
        p_match = self.threshold + (1 - self.threshold) / 256
        n = compared + 1
        return sum(
            math.comb(n, k) * p_match**k * (1 - p_match) ** (n - k)
            for k in range(matches + 1)
        )

    @functools.cached_property
    def least_matches(self) -> list[int]:
        """The minimum number of matches a pair needs to avoid pruning at each comparison step."""

        def find_min_matches(compared: int) -> int:
            posterior = functools.partial(self.posterior, compared=compared)
            return bisect.bisect_left(range(compared), self.tolerance, key=posterior)

        return [
            find_min_matches(min(start + _STEP, self.hashes))
            for start in range(0, self.hashes, _STEP)
        ]

    def signatures(self, doc_shingles: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash signatures, with one row of ``hashes`` bytes per shingle set."""
        factors = (
            splitmix64(np.arange(1, self.hashes + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        sizes = np.fromiter(map(len, doc_shingles), np.int64)
        min_hashes = np.zeros((self.hashes, len(doc_shingles)), np.uint64)
        for span in chunk_slices(sizes, _CACHED_SHINGLES):
            values = (
                splitmix64(np.concatenate(doc_shingles[span])).astype(np.uint32) | 1
            )
            starts = lengths_to_offsets(sizes[span])[:-1]
            min_hashes[:, span] = [
                np.minimum.reduceat(values * factor, starts) for factor in factors
            ]
        return np.ascontiguousarray(splitmix64(min_hashes).T, np.uint8)

    def band_values(self, signatures: np.ndarray) -> np.ndarray:
        """Split each signature into LSH bands and pack each band into one integer."""
        num_bands, rows_per_band = self.banding
        padded = np.zeros((len(signatures), num_bands, 8), np.uint8)
        padded[:, :, :rows_per_band] = signatures[
            :, : num_bands * rows_per_band
        ].reshape(-1, num_bands, rows_per_band)
        return padded.view(np.uint64)[:, :, 0]

    def prune(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the candidate pairs that may still meet the threshold.

        Each column of ``pairs`` holds two row indices into ``signatures``.
        """
        matches = np.zeros(pairs.shape[1], np.int64)
        for step, min_matches in enumerate(self.least_matches):
            left, right = signatures[pairs, step * _STEP : (step + 1) * _STEP]
            matches += np.count_nonzero(left == right, axis=1)
            pairs = pairs[:, matches >= min_matches]
            matches = matches[matches >= min_matches]
            if not len(matches):
                break
        return pairs

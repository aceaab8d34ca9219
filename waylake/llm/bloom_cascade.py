"""A Bloom filter cascade for exact membership tests over a known universe of keys.

The first filter holds the listed keys. The second holds the first filter's false positives from the
universe, the third holds the listed keys that match the second, and so on until no false positives
remain (Larisch et al., "CRLite", 2017). A key is listed if it matches an odd number of consecutive
levels. The size is linear in the number of listed keys and only logarithmic in the universe size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, arrow_udf, bit_or

from waylake.llm.batches import hash_strings, lengths_to_offsets, splitmix64
from waylake.scratch import materialize_with_count, scratch_scope
from waylake.settings import BROADCAST_BYTES


def _bit_positions(
    keys: pa.Array, seed: int, probes: int, num_words: int
) -> Iterator[np.ndarray]:
    hashes = hash_strings(keys, seed)
    return (splitmix64(hashes + probe) % (64 * num_words) for probe in range(probes))


@dataclass(frozen=True, eq=False)
class BloomFilter:
    """One level of a cascade. Each has its own hash seed, so false positives are independent."""

    seed: int
    probes: int
    words: np.ndarray

    @classmethod
    def of(
        cls, keys_df: DataFrame, seed: int, probes: int, num_words: int
    ) -> "BloomFilter":
        """Build a filter from the ``key`` column, collecting only its bit array to the driver."""

        def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words = np.zeros(num_words, np.uint64)
            for batch in batches:
                for positions in _bit_positions(batch["key"], seed, probes, num_words):
                    np.bitwise_or.at(words, positions >> 6, 1 << (positions & 63))
            nonzero = np.flatnonzero(words)
            yield pa.record_batch(
                {"word": nonzero, "bits": words[nonzero].view(np.int64)}
            )

        partial_df = keys_df.mapInArrow(set_bits, "word long, bits long")
        merged = partial_df.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
        words = np.zeros(num_words, np.uint64)
        words[merged["word"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
        return cls(seed, probes, words)

    def passes(self, keys: pa.Array) -> np.ndarray:
        is_match = np.ones(len(keys), bool)
        for positions in _bit_positions(keys, self.seed, self.probes, len(self.words)):
            is_match &= self.words[positions >> 6] >> (positions & 63) & 1 == 1
        return is_match

    def passing(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose ``key`` matches the filter, including false positives."""

        def filter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (batch.filter(self.passes(batch["key"])) for batch in batches)

        return keys_df.mapInArrow(filter_batches, keys_df.schema)


@dataclass(frozen=True)
class BloomCascade:
    """Exact membership test for listed and universe keys. Other keys may be false positives."""

    levels: tuple[BloomFilter, ...]

    def is_listed(self, keys: pa.Array) -> np.ndarray:
        encoded = keys.dictionary_encode()
        levels_matched = np.zeros(len(encoded.dictionary), np.int64)
        candidates = np.arange(len(levels_matched))
        for level in self.levels:
            candidates = candidates[level.passes(encoded.dictionary.take(candidates))]
            levels_matched[candidates] += 1
        return levels_matched[encoded.indices.to_numpy()] % 2 == 1

    def listed_among(self, keys: Column) -> Column:
        """Filter an array column to its listed keys. Arrays and their elements must be non-null."""

        @arrow_udf("array<string>")
        def listed_keys(key_arrays: pa.Array) -> pa.Array:
            is_listed = self.is_listed(key_arrays.flatten())
            offsets = lengths_to_offsets(is_listed)[
                lengths_to_offsets(key_arrays.value_lengths().to_numpy())
            ]
            listed = key_arrays.flatten().filter(is_listed)
            return pa.ListArray.from_arrays(offsets.astype(np.int32), listed)

        return listed_keys(keys)


def build_cascade(
    listed: DataFrame, universe: DataFrame, probes: int = 8
) -> BloomCascade:
    """Build the cascade from two single-column string DataFrames, ignoring nulls and duplicates.

    The first level yields about as many false positives as there are listed keys, so the universe
    is scanned but never shuffled. Later levels have a false positive rate of 1 in ``2 ** probes``.
    Raises ``ValueError`` if the cascade would exceed the broadcast limit.
    """
    max_words = BROADCAST_BYTES.get(listed.sparkSession) // 8
    universe = universe.toDF("key").dropna()
    levels = []

    def add_level(keys_df: DataFrame, num_keys: int, level_probes: int) -> BloomFilter:
        num_words = math.ceil(num_keys * level_probes / math.log(2) / 64)
        if num_words + sum(len(level.words) for level in levels) > max_words:
            raise ValueError(f"the filters need more than {BROADCAST_BYTES.key} allows")
        levels.append(BloomFilter.of(keys_df, len(levels), level_probes, num_words))
        return levels[-1]

    with scratch_scope():
        members_df, num_keys = materialize_with_count(
            listed.toDF("key").dropna().distinct()
        )
        if not num_keys:
            return BloomCascade(())
        universe_size = universe.agg(approx_count_distinct("key")).first()[0]
        first_level = add_level(
            members_df, num_keys, max(1, round(math.log2(1 + universe_size / num_keys)))
        )
        false_positives_df, num_keys = materialize_with_count(
            first_level.passing(universe).distinct().subtract(members_df)
        )
        while num_keys:
            matched_df = add_level(false_positives_df, num_keys, probes).passing(
                members_df
            )
            members_df, (false_positives_df, num_keys) = (
                false_positives_df,
                materialize_with_count(matched_df),
            )
    return BloomCascade(tuple(levels))
